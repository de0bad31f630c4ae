"""Test alert matching, cooldown suppression and rule edits."""

from itertools import product
from math import inf, nan
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tapeline.functions.clock import DAY, HOUR
from tapeline.operators import alerts, thresholds
from tapeline.operators.cooldown import alerts_with_cooldown
from tapeline.operators.point_in_time import match_alerts_point_in_time
from tapeline.operators.rules import apply_edits, normalize_rules, rule_fires
from tapeline.plans.alerts_sql import ALERTS_POINT_IN_TIME
from tapeline.sources.tables import SCHEMAS, read_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.execution import get_executed_plan, get_shuffle_row_counts
from tests.rows import at, make_rules, make_ticks, values

RULES = [
    ("AAAUSDT", "PRICE", "UP", 110.0, True),
    ("AAAUSDT", "PRICE", "DOWN", 90.0, True),
    ("AAAUSDT", "VOLUME", "UP", 3.0, True),
    ("AAAUSDT", "VOLUME", "DOWN", 5.0, True),
    ("BBBUSDT", "PRICE", "DOWN", 45.0, False),
    ("BBBUSDT", "PRICE", "UP", None, True),
    ("aaausdt", "PRICE", "UP", 1.0, True),
    ("AAAUSDT", "price", "UP", 1.0, True),
]
EXPECTED_ALERTS = [(1, 1), (1, 6), (2, 3), (3, 4), (3, 5)]
# Joins are planned as shuffle joins; AQE only decides to broadcast the small side at runtime.
ADAPTIVE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
# The threshold is high enough to broadcast one row each for a few symbols, but not their rules.
LOW_BROADCAST_THRESHOLD_CONF = {
    "spark.tapeline.broadcastBytes": 4000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def test_targets_are_inclusive_and_matching_is_case_sensitive(spark):
    fired = alerts.match_alerts(make_ticks(spark), make_rules(spark, RULES))
    assert values(fired, "alert_id", "seq") == EXPECTED_ALERTS


def test_inactive_rules_fire_when_active_only_is_false(spark):
    fired = alerts.match_alerts(
        make_ticks(spark), make_rules(spark, RULES), active_only=False
    )
    assert values(fired, "alert_id", "seq") == [*EXPECTED_ALERTS, (5, 8)]


def test_only_readings_that_trigger_a_rule_are_shuffled(spark, configure):
    configure(LOW_BROADCAST_THRESHOLD_CONF)
    ticks = make_ticks(
        spark, (("A", float(n), float(n % 1000), n) for n in range(1, 3001))
    )
    rules = [
        *(("A", "PRICE", "UP", 3000.0 - n, True) for n in range(40)),
        *(("A", "PRICE", "DOWN", 1.0 + n, True) for n in range(3)),
        ("A", "VOLUME", "UP", 900.0, True),
        ("A", "PRICE", "UP", 1.0, False),
    ]
    fired = alerts.match_alerts(ticks, make_rules(spark, rules))
    assert max(get_shuffle_row_counts(get_executed_plan(fired))) == 40 + 3 + 300
    assert fired.count() == sum(range(41)) + sum(range(4)) + 300


def test_alerts_match_naive_join_when_rules_exceed_broadcast_threshold(
    spark, configure
):
    configure(LOW_BROADCAST_THRESHOLD_CONF)
    edge_values = [None, nan, -inf, -2.0, -0.0, 0.0, 1.0, 1.0001, 3.0, inf]
    ticks = make_ticks(
        spark, product(["A", "B", "C", "D", None], edge_values, edge_values, [0])
    )
    rule_rows = [
        *product("A", ["PRICE", "VOLUME"], ["UP", "DOWN"], edge_values, [True]),
        *product("BB", ["PRICE", "VOLUME"], ["UP"], [1.0001, 3.0], [True]),
        ("C", "PRICE", "DOWN", 0.0, True),
    ]
    rules = make_rules(spark, rule_rows)
    fired = alerts.match_alerts(ticks, rules)
    expected = (
        ticks.filter("price IS NOT NULL").join(rules, "symbol").filter(rule_fires())
    )
    assert_same_rows(fired.select(*expected.columns), expected)
    assert sorted(fired.columns) == sorted(expected.columns)


def test_first_alerts_do_not_sort_all_ticks(spark, monkeypatch):
    materialize, plans = thresholds.materialize, []

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(thresholds, "materialize", materialize_spy)
    trade_exprs = (
        "'A' AS symbol",
        "double(id) AS price",
        "1D AS volume",
        "id AS event_ms",
    )
    ticks = spark.range(3000).selectExpr(
        "id AS seq", *trade_exprs, "timestamp_millis(id) AS received_at"
    )
    fired = alerts.first_alerts(
        ticks, make_rules(spark, [("A", "PRICE", "UP", 2000.5, True)])
    )
    assert values(fired, "alert_id", "seq") == [(1, 2001)]
    full_scan_plans = [plan for plan in plans if "Range" in plan]
    assert full_scan_plans and not any("Sort" in plan for plan in full_scan_plans)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_first_alerts_match_naive_join_with_edge_values_ties_and_duplicates(
    spark, configure, broadcast_bytes
):
    configure({"spark.tapeline.broadcastBytes": broadcast_bytes})
    rng = Random(3)
    edge_values = [None, nan, -inf, -2.0, 0.0, 1.0, 1.0001, 3.0, inf]
    arrival_times = [None, *(at(offset) for offset in range(12))]
    trades = enumerate(product(["A", "B", None], edge_values, edge_values))
    rows = [(n % 50, *trade, None, rng.choice(arrival_times)) for n, trade in trades]
    ticks = spark.createDataFrame(rows * 2, SCHEMAS["ticks"]).coalesce(2)
    rule_rows = product(
        ["A", "B", "C", None], ["PRICE", "VOLUME"], ["UP", "DOWN"], edge_values, [True]
    )
    rules = make_rules(spark, rule_rows).coalesce(2)
    tick = struct("received_at", "seq", "price", "volume", "event_ms")
    matches = (
        ticks.filter("price IS NOT NULL").join(rules, "symbol").filter(rule_fires())
    )
    first_matches = matches.groupBy(*rules.columns).agg(F.min(tick).alias("tick"))
    expected = first_matches.select(*rules.columns, "tick.*")
    assert_same_rows(
        alerts.first_alerts(ticks, rules.union(rules)), expected.union(expected)
    )


def test_filter_new_extremes_keeps_only_ticks_outside_range_of_earlier_periods(spark):
    readings = [
        (5.0, 2.0),
        (7.0, nan),
        (6.0, 2.0),
        (7.0, None),
        (nan, 1.0),
        (4.0, 1.0),
        (6.0, 3.0),
    ]
    ticks = make_ticks(
        spark, (("A", *reading, n) for n, reading in enumerate(readings))
    )
    extremes = thresholds.filter_new_extremes(ticks, period=col("seq"))
    assert sorted(tick.seq for tick in extremes.collect()) == [1, 2, 6, 7]


def test_first_alerts_match_naive_join_with_edge_values_over_many_hours(spark):
    rng = Random(5)
    edge_values = [None, nan, -inf, -2.0, 0.0, 1.0, 1.0001, 3.0, inf]
    arrival_times = [None, *(at(step * HOUR // 2) for step in range(40))]
    trades = enumerate(product(["A", "B", None], edge_values, edge_values))
    rows = [(n % 50, *trade, None, rng.choice(arrival_times)) for n, trade in trades]
    ticks = spark.createDataFrame(rows * 2, SCHEMAS["ticks"]).coalesce(2)
    rule_rows = product(
        ["A", "B", None], ["PRICE", "VOLUME"], ["UP", "DOWN"], edge_values, [True]
    )
    rules = make_rules(spark, rule_rows).coalesce(2)
    tick = struct("received_at", "seq", "price", "volume", "event_ms")
    matches = (
        ticks.filter("price IS NOT NULL").join(rules, "symbol").filter(rule_fires())
    )
    first_matches = matches.groupBy(*rules.columns).agg(F.min(tick).alias("tick"))
    assert_same_rows(
        alerts.first_alerts(ticks, rules),
        first_matches.select(*rules.columns, "tick.*"),
    )
    assert thresholds.filter_new_extremes(ticks.limit(0), period=col("seq")).isEmpty()


def test_price_crossings_are_detected_at_any_magnitude(spark):
    prices = [1.0, 1.0000001, 1.0, 1e300, 5e-324, 2.0, 2.0, 1.5]
    targets = [1e-300, 1.0, 1.00000005, 1.5, 2.0, 1e200]
    rules = [
        ("A", "PRICE", direction, target, True)
        for direction in ("UP", "DOWN")
        for target in targets
    ]
    expected = [
        (alert_id, seq)
        for alert_id, (_, _, direction, target, _) in enumerate(rules, 1)
        for seq, (old, new) in enumerate(zip(prices, prices[1:]), 2)
        if (old < target <= new if direction == "UP" else old > target >= new)
    ]
    ticks = make_ticks(spark, (("A", price, 1.0, n) for n, price in enumerate(prices)))
    crossings = alerts.price_crossings(ticks, make_rules(spark, rules))
    assert values(crossings, "alert_id", "seq") == expected


@pytest.mark.parametrize(
    "cooldown_ms, span_ms", [(7, 3000), (20, 9000), (3, 40_000), (DAY, 400 * DAY)]
)
@pytest.mark.parametrize(
    "joins", [{}, ADAPTIVE_JOIN_CONF], ids=["as planned", "replanned"]
)
def test_cooldown_matches_sequential_reference(
    spark, configure, cooldown_ms, span_ms, joins
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50, **joins})
    rng = Random(cooldown_ms)
    trades = [("A", rng.random(), 1.0, rng.randrange(span_ms)) for _ in range(6000)]
    targets = [0.0, 0.0, 0.5, 0.99]

    expected = []
    for alert_id, target in enumerate(targets, 1):
        cooldown_end_ms = 0
        for ms, seq in sorted(
            (t[3], seq) for seq, t in enumerate(trades, 1) if t[1] >= target
        ):
            if ms >= cooldown_end_ms:
                expected.append([alert_id, seq, 0])
                cooldown_end_ms = ms + cooldown_ms
            else:
                expected[-1][2] += 1

    rules = make_rules(
        spark, (("A", "PRICE", "UP", target, True) for target in targets)
    )
    actual = alerts_with_cooldown(make_ticks(spark, trades), rules, cooldown_ms)
    assert values(actual, "alert_id", "seq", "suppressed_count") == sorted(
        map(tuple, expected)
    )


@pytest.mark.parametrize("calm_states_per_day", [0, 2])
def test_frequently_edited_rules_match_reference_sql(
    spark, awkward_dir, as_if_huge, calm_states_per_day
):
    table_names = ("ticks", "user_alerts", "alert_edits")
    ticks, rules, edits = (read_table(spark, awkward_dir, name) for name in table_names)
    fired = match_alerts_point_in_time(
        ticks, normalize_rules(rules), edits, calm_states_per_day
    )
    assert_matches_sql(fired, ALERTS_POINT_IN_TIME, awkward_dir)


@pytest.mark.parametrize("calm_states_per_day", [0, 32])
def test_large_edited_rule_set_matches_reference_sql(
    spark, awkward_dir, configure, calm_states_per_day
):
    configure(LOW_BROADCAST_THRESHOLD_CONF)
    table_names = ("ticks", "user_alerts", "alert_edits")
    ticks, rules, edits = (read_table(spark, awkward_dir, name) for name in table_names)
    fired = match_alerts_point_in_time(
        ticks, normalize_rules(rules), edits, calm_states_per_day
    )
    assert_matches_sql(fired, ALERTS_POINT_IN_TIME, awkward_dir)


def test_apply_edits_is_idempotent(spark, awkward_dir):
    edits = read_table(spark, awkward_dir, "alert_edits")
    updated_rules = apply_edits(
        normalize_rules(read_table(spark, awkward_dir, "user_alerts")), edits
    )
    assert_same_rows(apply_edits(updated_rules, edits), updated_rules)


def test_late_arriving_edit_does_not_overwrite_newer_edit(spark):
    def make_edit(offset_ms: int, target: float):
        row = (
            offset_ms,
            1,
            "UPDATE",
            at(offset_ms),
            1,
            "A",
            "PRICE",
            "UP",
            target,
            True,
        )
        return spark.createDataFrame([row], SCHEMAS["alert_edits"])

    rules = apply_edits(
        apply_edits(make_rules(spark, RULES[:1]), make_edit(9, 7.0)), make_edit(5, 6.0)
    )
    assert values(rules, "target_value", "changed_at") == [(7, 9)]
