"""OHLCV candles and window statistics."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    sequence,
    sqrt,
    try_divide,
    unix_millis,
    when,
)

from tapeline.functions.clock import DAY, HOUR, MINUTE, epoch_ms, floor_to, to_time
from tapeline.functions.numbers import pct_change, round_to
from tapeline.operators.summaries import (
    time_bucket,
    build_bucket_series,
    summarize_by_interval,
    merge_summaries,
    compute_partial_summaries,
    summarize,
)
from tapeline.operators.ticks import filter_timestamped_ticks, filter_traded_within

# Bucket widths stored by the batch layer, and those available to charts.
STORED_INTERVALS = {"1h": HOUR, "4h": 4 * HOUR}
CHART_INTERVALS = {
    "1m": MINUTE,
    "5m": 5 * MINUTE,
    "15m": 15 * MINUTE,
    "1h": HOUR,
    "4h": 4 * HOUR,
    "1d": DAY,
}

PRICES = ("open", "high", "low", "close")
CANDLE_COLUMNS = ("symbol", "interval", "open_time", *PRICES, "volume", "trade_count")
METRIC_DECIMALS = 4


def mean_price() -> Column:
    """Return a summary's unweighted mean price."""
    return col("price_sum") / col("trade_count")


def vwap() -> Column:
    """Return a summary's volume-weighted average price, or null if it has no volume."""
    return try_divide("turnover", "volume")


def volatility() -> Column:
    """Return the sample standard deviation of a summary's prices as a percentage of their mean.

    The result is null for a single trade or a mean of zero.
    """
    stddev = sqrt(try_divide("price_scatter", col("trade_count") - 1))
    return try_divide(stddev, mean_price()) * 100


def to_candles(summaries: DataFrame, decimals: int = METRIC_DECIMALS) -> DataFrame:
    """Convert ``summarize_by_interval`` output to the candle schema. ``close_time`` is exclusive."""
    return summaries.select(
        "symbol",
        "interval",
        to_time("bucket_ms").alias("open_time"),
        to_time(col("bucket_ms") + col("width_ms")).alias("close_time"),
        *PRICES,
        "volume",
        "trade_count",
        mean_price().alias("avg_price"),
        round_to(pct_change("low", "high"), decimals).alias("high_low_pct"),
        round_to(pct_change("open", "close"), decimals).alias("close_change_pct"),
    )


def to_stats(summaries: DataFrame, decimals: int = METRIC_DECIMALS) -> DataFrame:
    """Convert ``summarize_by_interval`` output to the statistics table schema."""
    return summaries.select(
        "symbol",
        col("interval").alias("window_label"),
        to_time("bucket_ms").alias("window_start"),
        to_time(col("bucket_ms") + col("width_ms")).alias("window_end"),
        round_to(vwap(), decimals).alias("vwap"),
        mean_price().alias("avg_price"),
        col("high").alias("max_price"),
        col("low").alias("min_price"),
        col("volume").alias("total_volume"),
        "trade_count",
        round_to(volatility(), decimals).alias("volatility"),
    )


def ohlcv_candles(
    ticks: DataFrame, intervals: Mapping[str, int] = STORED_INTERVALS
) -> DataFrame:
    """Build one candle per symbol, interval and non-empty bucket."""
    return to_candles(summarize_by_interval(filter_timestamped_ticks(ticks), intervals))


def market_stats(
    ticks: DataFrame, intervals: Mapping[str, int] = STORED_INTERVALS
) -> DataFrame:
    """Compute VWAP, volatility and price range per symbol, interval and non-empty window."""
    return to_stats(summarize_by_interval(filter_timestamped_ticks(ticks), intervals))


def candle_rollups(
    ticks: DataFrame, intervals: Mapping[str, int] = CHART_INTERVALS
) -> DataFrame:
    """Build candles with VWAP at every interval, rolled up from the finest for consistency."""
    summaries = summarize_by_interval(filter_timestamped_ticks(ticks), intervals)
    return summaries.withColumn("open_time", to_time("bucket_ms")).select(
        *CANDLE_COLUMNS, vwap().alias("vwap")
    )


def gap_filled_candles(
    ticks: DataFrame, start: datetime, end: datetime, width_ms: int = HOUR
) -> DataFrame:
    """Build gap-free candles from each symbol's first trade in ``[start, end)`` until ``end``.

    Buckets without trades are forward-filled with the previous close and have zero volume.
    """
    end_ms = epoch_ms(end)
    period_ticks = filter_traded_within(
        filter_timestamped_ticks(ticks), end, end_ms - epoch_ms(start)
    )
    next_bucket_ms = lead("bucket_ms").over(
        Window.partitionBy("symbol").orderBy("bucket_ms")
    )
    bucket_starts = sequence(
        "bucket_ms", col("until_ms") - 1, lit(width_ms).cast("long")
    )
    has_trades = col("open_ms") == col("bucket_ms")
    return (
        build_bucket_series(period_ticks, width_ms)
        .withColumn("until_ms", coalesce(next_bucket_ms, lit(end_ms)))
        .withColumn("open_ms", explode(bucket_starts))
        .select(
            "symbol",
            to_time("open_ms").alias("open_time"),
            *(
                when(has_trades, col(name)).otherwise(col("close")).alias(name)
                for name in PRICES
            ),
            coalesce(when(has_trades, col("volume")), lit(0.0)).alias("volume"),
            when(has_trades, col("trade_count")).otherwise(0).alias("trade_count"),
        )
    )


def _count_trades_where(condition: Column) -> Column:
    return F.sum(when(condition, col("trade_count")).otherwise(0))


def late_tick_repairs(
    ticks: DataFrame, lookback_ms: int = 2 * HOUR, refresh_every_ms: int = 10 * MINUTE
) -> DataFrame:
    """Recompute the hourly candles for which scheduled refreshes missed a late-arriving tick.

    A refresh reprocesses from the start of the widest stored bucket that overlaps its lookback.
    A tick that arrives at or after the last refresh of its bucket is never picked up.
    """
    max_width_ms = max(STORED_INTERVALS.values())
    last_refresh_ms = floor_to("event_ms", max_width_ms) + (
        max_width_ms + lookback_ms - refresh_every_ms
    )
    is_missed = (unix_millis("received_at") >= last_refresh_ms).alias("missed")
    partial_summaries = compute_partial_summaries(
        filter_timestamped_ticks(ticks), "symbol", time_bucket(HOUR), is_missed
    )
    missed_count = _count_trades_where(col("missed")).alias("missed_count")
    return (
        merge_summaries(partial_summaries, "bucket_ms", "symbol", also=[missed_count])
        .filter(col("missed_count") > 0)
        .withColumn("open_time", to_time("bucket_ms"))
        .select("symbol", "open_time", "missed_count", *PRICES, "volume", "trade_count")
    )


def hourly_summaries(ticks: DataFrame) -> DataFrame:
    """Build a mergeable summary per symbol and hour (``open_time``), ready to be stored."""
    hour = to_time(floor_to("event_ms", HOUR))
    return summarize(
        filter_timestamped_ticks(ticks).withColumn("open_time", hour),
        "open_time",
        "symbol",
    )


def merge_layers(stored_summaries: DataFrame, new_ticks: DataFrame) -> DataFrame:
    """Merge stored ``hourly_summaries`` with newly arrived ticks into up-to-date hourly candles.

    Summaries store the event times of their open and close, so a late tick can replace either.
    """
    hour = to_time(floor_to("event_ms", HOUR)).alias("open_time")
    new_summaries = compute_partial_summaries(
        filter_timestamped_ticks(new_ticks), "symbol", hour
    )
    common_columns = [
        name for name in new_summaries.columns if name in stored_summaries.columns
    ]
    partial_summaries = stored_summaries.select(
        *common_columns, lit(True).alias("stored")
    ).unionByName(new_summaries.select(*common_columns, lit(False).alias("stored")))
    layer_counts = [
        _count_trades_where(col("stored")).alias("batch_count"),
        _count_trades_where(~col("stored")).alias("speed_count"),
    ]
    return merge_summaries(
        partial_summaries, "open_time", "symbol", also=layer_counts
    ).select("symbol", "open_time", *PRICES, "volume", "batch_count", "speed_count")
