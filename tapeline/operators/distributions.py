"""Approximate distributions of trade sizes, ingest lag and prices, using bounded memory."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    log,
    percentile_approx,
    rint,
    try_subtract,
    unix_millis,
    when,
    xxhash64,
)

from tapeline.functions.clock import HOUR, MINUTE, floor_to, to_date, to_time
from tapeline.functions.numbers import is_positive
from tapeline.operators.ticks import (
    filter_positive_ticks,
    filter_timestamped_ticks,
    filter_valid_ticks,
)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# A HyperLogLog sketch has 2**SKETCH_PRECISION registers, giving a standard error of 0.8%.
SKETCH_PRECISION = 14
MAX_LAG_MS = 2**63 - 1


def _approx_quantiles(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    estimates = percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def _aggregate_daily_and_overall(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by symbol and ``period``: the ``day`` as a string, or 'all' for the total."""
    period = when(grouping("day") == 1, "all").otherwise(col("day").cast("string"))
    grouped = df.groupingSets([["symbol", "day"], ["symbol"]], "symbol", "day")
    return grouped.agg(period.alias("period"), *aggregates).drop("day")


def trade_size_quantiles(ticks: DataFrame) -> DataFrame:
    """Return approximate percentiles of each symbol's positive volumes, by day and overall."""
    trades = (
        filter_timestamped_ticks(ticks)
        .filter(is_positive("volume"))
        .withColumn("day", to_date("event_ms"))
    )
    return _aggregate_daily_and_overall(
        trades,
        count("*").alias("trade_count"),
        *_approx_quantiles("volume", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
    )


def ingest_lag(ticks: DataFrame, late_threshold_ms: int = 10 * MINUTE) -> DataFrame:
    """Return approximate percentiles of the lag from event time to arrival, per arrival hour."""
    received_ms = unix_millis("received_at")
    return (
        ticks.filter(isnotnull("event_ms"))
        .withColumn(
            "lag", coalesce(try_subtract(received_ms, "event_ms"), lit(MAX_LAG_MS))
        )
        .groupBy(to_time(floor_to(received_ms, HOUR)).alias("hour_start"))
        .agg(
            count("*").alias("tick_count"),
            count_if(col("lag") > late_threshold_ms).alias("late_count"),
            F.max("lag").alias("max_lag_ms"),
            *_approx_quantiles("lag", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}),
        )
    )


def daily_price_sketches(ticks: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of traded prices per symbol and ``day``."""
    return (
        filter_positive_ticks(ticks)
        .groupBy("symbol", to_date("event_ms").alias("day"))
        .agg(
            count("*").alias("trade_count"),
            hll_sketch_agg(xxhash64("price"), SKETCH_PRECISION).alias("sketch"),
        )
    )


def distinct_price_levels(sketches: DataFrame) -> DataFrame:
    """Estimate each symbol's distinct price count from daily sketches, by day and overall."""
    return _aggregate_daily_and_overall(
        sketches,
        F.sum("trade_count").alias("trade_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("price_levels"),
    )


def busiest_price_levels(
    ticks: DataFrame, level_ratio: float = 1.001, min_percent: float = 2
) -> DataFrame:
    """Return the price levels that account for at least ``min_percent`` of their symbol's trades.

    Levels are logarithmic buckets, so their cardinality per symbol is low enough for exact counts.
    """
    level = rint(log("price") / math.log(level_ratio)).cast("int").alias("level_no")
    return (
        filter_valid_ticks(ticks)
        .filter(is_positive("price"))
        .groupBy("symbol", level)
        .agg(count("*").alias("level_trades"))
        .withColumn(
            "symbol_trades", F.sum("level_trades").over(Window.partitionBy("symbol"))
        )
        .filter(col("level_trades") * 100 >= col("symbol_trades") * min_percent)
    )
