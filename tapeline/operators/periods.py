"""Sessionization of trades into live periods, during which a symbol's price never goes stale.

Periods are computed and stored as partial periods split at midnight, so each day is independent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, pmod, when

from tapeline.functions.clock import DAY, floor_to, to_time
from tapeline.operators.prices import MAX_PRICE_AGE_MS


def build_partial_periods(
    ticks: DataFrame, gap_ms: int = MAX_PRICE_AGE_MS
) -> DataFrame:
    """Pre-aggregate ticks by symbol and time bucket, with buckets too short to contain a gap."""
    bucket = greatest(floor_to("event_ms", gap_ms), floor_to("event_ms", DAY)).alias(
        "cell"
    )
    return (
        ticks.groupBy("symbol", bucket)
        .agg(
            F.min("event_ms").alias("first_ms"),
            F.max("event_ms").alias("last_ms"),
            count("*").alias("tick_count"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
        )
        .drop("cell")
    )


def merge_periods(
    partial_periods: DataFrame,
    keys: Sequence[str],
    gap_ms: int = MAX_PRICE_AGE_MS,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Merge each group's partial periods that overlap or are at most ``gap_ms`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_ms")
    prev_end_ms = F.max("last_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_period_flag = when(col("first_ms") - prev_end_ms > gap_ms, 1).otherwise(0)
    return (
        partial_periods.withColumn("begins", new_period_flag)
        .withColumn("period", F.sum("begins").over(window))
        .groupBy(*keys, "period")
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            F.sum("tick_count").alias("tick_count"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            *extra_aggs,
        )
        .drop("period")
    )


def merge_daily_periods(
    daily_periods: DataFrame, gap_ms: int = MAX_PRICE_AGE_MS
) -> DataFrame:
    """Merge daily periods across day boundaries, comparing only those adjacent to midnight."""
    is_near_midnight = (pmod("first_ms", lit(DAY)) < gap_ms) | (
        pmod("last_ms", lit(DAY)) >= DAY - gap_ms
    )
    merged = merge_periods(daily_periods.filter(is_near_midnight), ["symbol"], gap_ms)
    return merged.unionByName(
        daily_periods.filter(~is_near_midnight).select(*merged.columns)
    ).select(
        "symbol",
        to_time("first_ms").alias("first_time"),
        to_time("last_ms").alias("last_time"),
        "tick_count",
        "high",
        "low",
    )
