"""Technical indicators computed over each symbol's time-bucketed closing prices."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    first,
    lag,
    last,
    least,
    lit,
    log,
    sqrt,
    stddev_pop,
    when,
)

from tapeline.functions.clock import DAY, HOUR, MINUTE, to_date, to_time
from tapeline.functions.numbers import pct_change, positive_or_zero
from tapeline.operators.stretches import STRETCH, along_stretch, in_stretches, own_rows
from tapeline.operators.summaries import build_bucket_series, summarize_by_bucket
from tapeline.operators.ticks import filter_positive_ticks

# Weights within an EMA block are at most exp(MAX_LOG_WEIGHT), well within the range of a double.
MAX_LOG_WEIGHT = 300


def minute_closes(ticks: DataFrame) -> DataFrame:
    """Return the last positive price per symbol and non-empty minute."""
    return summarize_by_bucket(filter_positive_ticks(ticks), MINUTE).select(
        "symbol", "bucket_ms", "close"
    )


def _select_minute_rows(chunked_df: DataFrame, *columns: Column | str) -> DataFrame:
    minute_start = to_time("bucket_ms").alias("minute_start")
    return own_rows(chunked_df).select("symbol", minute_start, "close", *columns)


def moving_average_bands(
    ticks: DataFrame, window_size: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute the moving average and Bollinger Bands of the last ``window_size`` minute closes."""
    rolling_window = along_stretch().rowsBetween(1 - window_size, 0)
    rolling_stats = in_stretches(minute_closes(ticks), window_size - 1).withColumns(
        {
            "moving_avg": when(
                count("*").over(rolling_window) == window_size,
                avg("close").over(rolling_window),
            ),
            "width": num_stddevs * stddev_pop("close").over(rolling_window),
        }
    )
    return _select_minute_rows(
        rolling_stats,
        "moving_avg",
        (col("moving_avg") + col("width")).alias("upper_band"),
        (col("moving_avg") - col("width")).alias("lower_band"),
    )


def _max_block_rows(span: int) -> int:
    """Return the largest EMA block size that keeps weights within ``exp(MAX_LOG_WEIGHT)``."""
    if span < 2:
        raise ValueError("an exponential moving average needs a span of at least 2")
    return int(MAX_LOG_WEIGHT / -math.log1p(-2 / (span + 1)))


def _add_ema(chunked_df: DataFrame, span: int, output_col: str) -> DataFrame:
    """Add the exponential moving average of ``close`` as a weighted running sum.

    The weights grow geometrically, so the sum is computed in blocks to avoid overflow, and each
    block adds the decayed result of the previous one. Older blocks are ignored because they have
    decayed by a factor of e^300, far beyond the precision of a double.
    """
    alpha = 2 / (span + 1)
    log_decay = math.log1p(-alpha)
    block_rows = _max_block_rows(span)

    block_offset = col("position") % block_rows
    decay = exp((block_offset + 1) * log_decay)
    weight = when(col("position") == 0, 1.0).otherwise(alpha)
    block_window = Window.partitionBy(*STRETCH, col("position") - block_offset).orderBy(
        "position"
    )
    block_sum = F.sum(weight * col("close") / decay).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    prev_block_ema = last(
        when(block_offset == block_rows - 1, col(output_col)), ignorenulls=True
    ).over(along_stretch().rowsBetween(Window.unboundedPreceding, -1))
    return chunked_df.withColumn(
        output_col,
        when(col("position") == 0, col("close")).otherwise(block_sum * decay),
    ).withColumn(
        output_col, col(output_col) + coalesce(prev_block_ema * decay, lit(0.0))
    )


def compute_ema_trend(ticks: DataFrame, fast: int = 12, slow: int = 26) -> DataFrame:
    """Compute fast and slow exponential moving averages over each symbol's full minute series."""
    lookback_rows = 2 * max(_max_block_rows(fast), _max_block_rows(slow))
    closes = in_stretches(minute_closes(ticks), lookback_rows)
    ema_df = _add_ema(_add_ema(closes, fast, "ema_fast"), slow, "ema_slow")
    return _select_minute_rows(ema_df, "ema_fast", "ema_slow")


def compute_rolling_ticker(ticks: DataFrame) -> DataFrame:
    """Compute trailing 24-hour change, range and volume for each hour in which a symbol trades."""
    clean_ticks = filter_positive_ticks(ticks).withColumn(
        "volume", positive_or_zero("volume")
    )
    window_24h = (
        Window.partitionBy("symbol").orderBy("bucket_ms").rangeBetween(HOUR - DAY, 0)
    )
    return build_bucket_series(clean_ticks, HOUR).select(
        "symbol",
        to_time("bucket_ms").alias("hour_start"),
        col("close").alias("last_price"),
        F.max("high").over(window_24h).alias("high_24h"),
        F.min("low").over(window_24h).alias("low_24h"),
        F.sum("volume").over(window_24h).alias("volume_24h"),
        F.sum("trade_count").over(window_24h).alias("trades_24h"),
        pct_change(first("open").over(window_24h), "close").alias("change_24h_pct"),
    )


def compute_intraday_returns(ticks: DataFrame, width_ms: int) -> DataFrame:
    """Compute ``log_return`` between consecutive closes of a ``trade_date``, even across gaps."""
    day_window = Window.partitionBy("symbol", "trade_date").orderBy("bucket_ms")
    return (
        build_bucket_series(filter_positive_ticks(ticks), width_ms)
        .select(
            "symbol", "bucket_ms", "close", to_date("bucket_ms").alias("trade_date")
        )
        .withColumn("log_return", log(col("close") / lag("close").over(day_window)))
        .filter(col("log_return").isNotNull())
    )


def compute_realized_volatility(
    ticks: DataFrame, width_ms: int = 5 * MINUTE
) -> DataFrame:
    """Compute realized and downside volatility (root sum of squared returns) per symbol and day."""
    log_return = col("log_return")
    downside_return = least(log_return, lit(0.0))
    return (
        compute_intraday_returns(ticks, width_ms)
        .groupBy("symbol", "trade_date")
        .agg(
            count("*").alias("return_count"),
            (100 * sqrt(F.sum(log_return * log_return))).alias("realized_pct"),
            (100 * sqrt(F.sum(downside_return * downside_return))).alias(
                "downside_pct"
            ),
        )
    )
