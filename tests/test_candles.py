"""Test candles, statistics and profiles against a hand-calculated trading session."""

import statistics
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, max_by, min_by, to_date

from tapeline.functions.clock import DAY, HOUR, MINUTE
from tapeline.operators import candles, profiles
from tapeline.operators.ranking import with_rank
from tapeline.operators.summaries import (
    summarize_by_bucket,
    summarize_by_interval,
    compute_partial_summaries,
    summarize,
)
from tapeline.operators.ticks import filter_valid_ticks
from tapeline.sources.tables import SCHEMAS, read_table
from tests.compare import assert_same_rows
from tests.execution import get_executed_plan, get_shuffle_row_counts
from tests.rows import at, make_ticks, values


def test_hourly_candles(spark):
    hourly = candles.ohlcv_candles(make_ticks(spark), {"1h": HOUR}).drop(
        "interval", "close_time"
    )
    assert values(hourly) == [
        ("AAAUSDT", 0, 100, 110, 90, 105, 10, 5, 101.8, 22.2222, 5),
        ("AAAUSDT", HOUR, 120, 120, 120, 120, 0.5, 1, 120, 0, 0),
        ("BBBUSDT", 0, 50, 50, 40, 40, 0, 2, 45, 25, -20),
        ("TINYUSDT", 0, 1e-5, 1e-5, 1e-5, 1e-5, 1e6, 1, 1e-5, 0, 0),
        ("ZEROUSDT", 0, 0, 2, 0, 2, 2, 2, 1, None, None),
    ]


def test_vwap_and_volatility(spark):
    stats = candles.market_stats(make_ticks(spark)).filter(
        "symbol in ('AAAUSDT', 'BBBUSDT')"
    )
    assert values(
        stats, "symbol", "window_start", "window_end", "vwap", "volatility"
    ) == [
        ("AAAUSDT", 0, HOUR, 103.7, 7.3641),
        ("AAAUSDT", 0, 4 * HOUR, 104.4762, 9.5469),
        ("AAAUSDT", HOUR, 2 * HOUR, 120, None),
        ("BBBUSDT", 0, HOUR, None, 15.7135),
        ("BBBUSDT", 0, 4 * HOUR, None, 15.7135),
    ]


def test_merged_variance_is_numerically_stable_for_near_constant_prices(spark):
    rng = Random(3)
    prices = [45_000 + rng.randrange(3) / 1000 for _ in range(240)]
    ticks = make_ticks(
        spark, (("A", price, 1.0, n * MINUTE) for n, price in enumerate(prices))
    )
    merged = summarize_by_interval(ticks, {"7m": 7 * MINUTE, "4h": 4 * HOUR}).filter(
        "interval = '4h'"
    )
    assert merged.first().price_scatter == pytest.approx(
        240 * statistics.pvariance(prices), 1e-6
    )


def test_trade_order_is_preserved_for_extreme_sequence_numbers(spark):
    seq_numbers = [-(2**63), -1, 0, 2**36 - 1, 2**36, 2**63 - 1]
    rows = [
        (seq, "A", float(rank), 1.0, 5, at(0)) for rank, seq in enumerate(seq_numbers)
    ]
    summary = summarize(spark.createDataFrame(rows, SCHEMAS["ticks"]), "symbol")
    assert values(summary, "open", "close") == [(0, 5)]


def test_candles_do_not_depend_on_partitioning(spark, market_dir):
    ticks = read_table(spark, market_dir, "ticks")
    assert_same_rows(
        candles.market_stats(ticks.repartition(7)), candles.market_stats(ticks)
    )


def test_rollup_totals_are_consistent_across_intervals(spark, market_dir):
    rollups = candles.candle_rollups(read_table(spark, market_dir, "ticks"))
    is_valid_ohlc = "open BETWEEN low AND high AND close BETWEEN low AND high"
    totals = rollups.groupBy("symbol", "interval").agg(
        bool_and(expr(is_valid_ohlc)).alias("sound"),
        F.sum("trade_count"),
        min_by("open", "open_time"),
        max_by("close", "open_time"),
        F.max("high"),
        F.min("low"),
    )
    interval_counts = totals.groupBy(totals.drop("interval").columns).count()
    assert set(values(interval_counts, "sound", "count")) == {
        (True, len(candles.CHART_INTERVALS))
    }


def test_rollups_scan_once_and_do_not_explode_minute_rows(spark):
    num_minutes = 3000
    ticks = make_ticks(
        spark, (("A", 1.0 + n, 1.0, n * MINUTE) for n in range(num_minutes))
    )
    plan = get_executed_plan(candles.candle_rollups(ticks))
    assert max(get_shuffle_row_counts(plan)) == num_minutes
    assert "Generate" not in plan
    assert plan.count("Scan ") == 1
    assert plan.count("Sort (") == len(candles.CHART_INTERVALS)


@pytest.mark.parametrize(
    "widths",
    [[MINUTE, HOUR, DAY], [7 * MINUTE, 4 * HOUR], [HOUR - 1, HOUR, DAY - 1, DAY + 1]],
    ids=["nested", "overlapping", "never lining up"],
)
def test_rolled_up_intervals_match_direct_aggregation(spark, widths):
    rng = Random(4)
    trades = [
        (s, rng.random(), 1.0, rng.randrange(-2 * DAY, 2 * DAY)) for s in "AB" * 500
    ]
    ticks = make_ticks(spark, trades)
    summaries = summarize_by_interval(ticks, {str(width): width for width in widths})
    for width in widths:
        rolled_up = summaries.filter(col("width_ms") == width).drop(
            "interval", "width_ms"
        )
        assert_same_rows(
            rolled_up, summarize_by_bucket(ticks, width).select(*rolled_up.columns)
        )


def test_empty_hours_are_forward_filled_with_last_close(spark):
    ticks = make_ticks(spark, [("A", 1.0, None, HOUR), ("A", 2.0, 5.0, 3 * HOUR)])
    filled = candles.gap_filled_candles(ticks, at(0), at(5 * HOUR))
    assert values(filled, "open_time", "open", "volume", "trade_count") == [
        (HOUR, 1, 0, 1),
        (2 * HOUR, 1, 0, 0),
        (3 * HOUR, 2, 5, 1),
        (4 * HOUR, 2, 0, 0),
    ]


def test_profiles_from_partial_summaries_match_profiles_from_ticks(spark, awkward_dir):
    ticks = read_table(spark, awkward_dir, "ticks")
    daily_partials = compute_partial_summaries(
        filter_valid_ticks(ticks), "symbol", to_date("received_at")
    )
    assert_same_rows(
        profiles.to_profiles(profiles.aggregate_symbol_totals(daily_partials), at(0)),
        profiles.symbol_profiles(ticks, at(0)),
    )


def test_top_symbols_are_ordered_by_rank(spark):
    top = profiles.get_top_by_volume(
        profiles.summarize_trades(make_ticks(spark)), 3
    ).collect()
    assert [row.symbol for row in top] == ["TINYUSDT", "AAAUSDT", "ZEROUSDT"]


@pytest.mark.parametrize("descending, order", [(True, "fbcdea"), (False, "edbcfa")])
def test_ranking_treats_nan_as_largest_and_sorts_nulls_last(spark, descending, order):
    amounts = zip("abcdef", [None, 5.0, 5.0, 0.0, -3.0, float("nan")])
    df = spark.createDataFrame(amounts, "name string, amount double")
    ranked = with_rank(df, "amount", "name", descending)
    assert values(ranked, "rank", "name") == list(enumerate(order, 1))
