"""Edge case tests for column expressions."""

import json
import math
import sys
from datetime import date, datetime, timedelta, timezone
from random import Random

import pytest
from pyspark.sql.functions import isnotnull, lit

from tapeline.functions.clock import (
    HOUR,
    format_time_of_day,
    epoch_ms,
    floor_to,
    to_date,
    to_time,
)
from tapeline.functions.json import parse_decimal, parse_object
from tapeline.functions.numbers import (
    direction,
    log_bucket,
    pct_change,
    pct_change_or_zero,
    round_to,
)
from tapeline.functions.symbols import display_name


@pytest.fixture
def apply(spark):
    def evaluate(expression, inputs, data_type="double"):
        df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def test_rounds_half_away_from_zero_despite_float_error(apply):
    inputs = [1.005, 2.675, -1.005, 0.125, 1.00499999, 1e15, math.inf, None]
    assert apply(round_to("x", 2), inputs) == [
        1.01,
        2.68,
        -1.01,
        0.13,
        1.0,
        1e15,
        math.inf,
        None,
    ]


def test_rounding_preserves_nan_and_avoids_negative_zero(apply):
    nan, zero = apply(round_to("x", 2), [math.nan, -0.001])
    assert math.isnan(nan)
    assert math.copysign(1, zero) == 1


def test_pct_change_handles_invalid_baselines(apply):
    baselines = [4.0, 0.0, -5.0, None]
    assert apply(pct_change("x", lit(5.0)), baselines) == [25.0, None, -200.0, None]
    assert apply(pct_change_or_zero("x", lit(5.0)), [*baselines, math.nan]) == [
        25,
        0,
        0,
        0,
        0,
    ]


def test_direction_label_for_zero_change_is_configurable(apply):
    changes = [1.0, -1.0, 0.0, None]
    assert apply(direction("x"), changes) == ["up", "down", "flat", None]
    assert apply(direction("x", unchanged="up"), changes) == ["up", "down", "up", None]


def test_log_bucket_is_monotonic_across_double_range(apply):
    rng = Random(1)
    samples = [10 ** rng.uniform(-9, 9) for _ in range(99)]
    magnitudes = [5e-324, sys.float_info.max, math.inf, *samples]
    buckets = apply(
        log_bucket("x", 1024),
        [*sorted([0.0, *magnitudes, *(-m for m in magnitudes)]), math.nan],
    )
    assert buckets == sorted(buckets)
    assert len(set(buckets)) > 190


def test_buckets_and_dates_before_epoch(apply):
    assert apply(floor_to("x", HOUR), [-1, 0, HOUR - 1, HOUR], "long") == [
        -HOUR,
        0,
        0,
        HOUR,
    ]
    assert apply(to_date("x"), [-1, 0], "long") == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]


def test_nanosecond_timestamp_converts_to_null(apply):
    assert apply(to_time("x"), [1_740_570_908_668_000_000], "long") == [None]
    assert apply(to_date("x"), [1_740_570_908_668_000_000], "long") == [None]


def test_time_of_day_is_utc_regardless_of_session_time_zone(apply, configure):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    assert apply(format_time_of_day("x"), [48_630_999, -1, None], "long") == [
        "13:30:30",
        "23:59:59",
        None,
    ]


def test_naive_datetime_is_treated_as_utc():
    assert epoch_ms(datetime(1970, 1, 1, 1)) == HOUR
    assert epoch_ms(datetime(1970, 1, 1, 1, tzinfo=timezone(timedelta(hours=1)))) == 0


def test_display_name_removes_all_quote_currency_occurrences(apply):
    assert apply(display_name("x"), ["USDTXUSDT", "xusdt"], "string") == ["X", "xusdt"]


def test_parse_object_requires_single_complete_object(apply):
    # Deliberately corrupted JSON, made up for this test.
    invalid = [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1}}',
        '{"a": 1',
        "[]",
        "null",
        "",
        None,
    ]
    assert apply(parse_object("x", "a long"), invalid, "string") == [None] * len(
        invalid
    )
    valid = ["{}", '{"a": "1"}', ' {"b": 2,\n"a": 1} ']
    assert apply(parse_object("x", "a long"), valid, "string") == [
        (None,),
        (None,),
        (1,),
    ]


def test_parse_object_accepts_same_objects_as_json_loads(apply):
    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    # Deliberately corrupted JSON, made up for this test.
    texts = [
        '{"a":1},"x":1',
        '{"a":1}}]} junk',
        '1,"inner":{"a":1}',
        '{"a":1},{}',
        '[{"a":1}]',
    ]
    rng = Random(2)
    tokens = ['{"a":1}', '{"a":"x"}', "{}", *"{}[],: ", '"a"', '"', "1", "null"]
    texts += ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3000)]
    accepted = apply(isnotnull(parse_object("x", "a long")), texts, "string")
    assert accepted == [is_object(text) for text in texts]


def test_parse_decimal_accepts_only_decimal_literals(apply):
    assert apply(parse_decimal("x"), ["-1.5", "2.", ".5", "1e2"], "string") == [
        -1.5,
        2,
        0.5,
        100,
    ]
    assert set(
        apply(parse_decimal("x"), ["1f", "0x1p3", "NaN", "1,5", ""], "string")
    ) == {None}
