"""Tests for the volume heuristic and user-defined Python scorers."""

import numpy as np
import pandas as pd
import pytest

from tapeline.operators.scoring import (
    PREDICTION_SCHEMA,
    VOLUME_HEURISTIC,
    make_python_scorer,
    apply_scorer,
    unknown_trend,
)
from tapeline.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.rows import make_ticks, values

RESULT_COLUMNS = ("seq", "predicted_price", "trend", "confidence_score")


def test_volume_heuristic(spark):
    scored = apply_scorer(make_ticks(spark), VOLUME_HEURISTIC).where(
        "seq in (1, 2, 7, 8, 9, 10, 13)"
    )
    assert values(scored, *RESULT_COLUMNS) == [
        (1, 110.022, "STRONG UP", 0.50002),
        (2, 100.01, "UP", 0.50001),
        (7, 50, "DOWN", 0.5),
        (8, 40, "UNKNOWN", 0),
        (9, 0.001, "STRONG UP", 0.99),
        (10, 0, "DOWN", 0.50001),
        (13, None, "UNKNOWN", 0),
    ]


def test_python_heuristic_matches_native_implementation(spark, awkward_dir):
    def heuristic(price, volume):
        if not (np.isfinite(price) & np.isfinite(volume)).all():
            raise ValueError("not a usable tick")
        predicted = price * (1 + volume / 10000)
        trend_conditions = [predicted > price * 1.0001, predicted > price]
        columns = {
            "predicted_price": (predicted * (1 + 1e-12)).round(4),
            "trend": np.select(trend_conditions, ["STRONG UP", "UP"], "DOWN"),
            "confidence_score": (0.5 + volume * 0.00001).clip(upper=0.99),
        }
        return pd.DataFrame(columns)

    ticks = read_table(spark, awkward_dir, "ticks")
    scorer = make_python_scorer(
        heuristic, ["price", "volume"], PREDICTION_SCHEMA, unknown_trend
    )
    assert_same_rows(apply_scorer(ticks, scorer), apply_scorer(ticks, VOLUME_HEURISTIC))


def test_fallback_applies_only_to_failed_rows(spark):
    def reciprocal(price):
        inverted = [1 / float(value) for value in price]
        return pd.DataFrame(
            {"trend": "UP", "predicted_price": inverted, "confidence_score": 0.7}
        )

    prices = [4.0, 0.0, 2.0, 0.5, 0.0, 0.0, 10.0]
    ticks = make_ticks(spark, (("A", price, 1.0, 0) for price in prices)).coalesce(1)
    scorer = make_python_scorer(reciprocal, ["price"], PREDICTION_SCHEMA, unknown_trend)
    assert values(apply_scorer(ticks, scorer), *RESULT_COLUMNS) == [
        (seq, 1 / price, "UP", 0.7) if price else (seq, 0, "UNKNOWN", 0)
        for seq, price in enumerate(prices, 1)
    ]


@pytest.mark.parametrize("limit, scored_rows", [(0, 0), (5, 5), (99, 13)])
def test_failed_rows_get_typed_nulls_without_fallback(spark, limit, scored_rows):
    def double_seq(seq, symbol):
        if seq.max() > limit:
            raise ValueError("too large")
        return pd.DataFrame({"twice": 2 * seq, "named": symbol.notna()})

    scorer = make_python_scorer(
        double_seq, ["seq", "symbol"], "twice bigint, named boolean"
    )
    scored = apply_scorer(make_ticks(spark).coalesce(1), scorer)
    assert scored.dtypes[-2:] == [("twice", "bigint"), ("named", "boolean")]
    assert values(scored, "seq", "twice") == [
        (seq, 2 * seq if seq <= scored_rows else None) for seq in range(1, 14)
    ]


def test_output_schema_mismatch_fails_job(spark):
    scorer = make_python_scorer(
        lambda price: pd.DataFrame({"Worth": price}), ["price"], "worth double"
    )
    with pytest.raises(Exception, match="worth"):
        apply_scorer(make_ticks(spark), scorer).collect()


def test_scorer_can_reorder_output_and_mutate_input(spark):
    def double_price(price):
        price *= 2
        if (price == 0).any():
            raise ValueError("no price")
        return pd.DataFrame({"twice": price}).sort_values("twice")

    ticks = make_ticks(
        spark, (("A", price, 1.0, 0) for price in [3.0, 1.0, 0.0, 2.0])
    ).coalesce(1)
    scored = apply_scorer(
        ticks, make_python_scorer(double_price, ["price"], "twice double")
    )
    assert values(scored, "price", "twice") == [(0, None), (1, 2), (2, 4), (3, 6)]
