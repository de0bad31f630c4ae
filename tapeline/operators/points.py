"""The time-series view of the ticks: one point per symbol and millisecond.

Trades in the same millisecond are deduplicated by keeping the highest ``seq``. Charts show
points, while candles count every trade.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, max_by, min_by, when

from tapeline.functions.clock import HOUR, MINUTE, to_date, to_time
from tapeline.functions.numbers import finite_or_null, is_finite
from tapeline.operators.summaries import time_bucket
from tapeline.operators.ticks import filter_finite_ticks

# The time-series measurement name and field names for trades.
MEASUREMENT = "market_data"
FIELDS = ("price", "volume")


def get_last_write_by_key(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return ``seq`` and ``fields`` from each key's highest-``seq`` row, including null values."""
    latest_values = (max_by(name, "seq").alias(name) for name in fields)
    return df.groupBy(*keys).agg(*latest_values, F.max("seq").alias("seq"))


def to_points(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks into points, ignoring those without a symbol, time or finite price."""
    return get_last_write_by_key(
        filter_finite_ticks(ticks), ["symbol", "event_ms"], FIELDS
    )


def compute_daily_point_stats(points: DataFrame) -> DataFrame:
    """Compute point count, time range, mean price and total volume per symbol and UTC date."""
    return points.groupBy("symbol", to_date("event_ms").alias("event_date")).agg(
        count("*").alias("point_count"),
        to_time(F.min("event_ms")).alias("first_time"),
        to_time(F.max("event_ms")).alias("last_time"),
        avg("price").alias("mean_price"),
        F.sum(finite_or_null("volume")).alias("total_volume"),
    )


def field_records(points: DataFrame) -> DataFrame:
    """Unpivot points to long format, with one record per finite field value."""
    return (
        points.withColumns(
            {"measurement": lit(MEASUREMENT), "event_time": to_time("event_ms")}
        )
        .unpivot(
            ["measurement", "symbol", "event_time"],
            list(FIELDS),
            "field",
            "field_value",
        )
        .filter(is_finite("field_value"))
    )


def downsample(
    points: DataFrame, width_ms: int = MINUTE, by: Sequence[str] = ()
) -> DataFrame:
    """Compute last price, mean price and point count per symbol and non-empty ``bucket_ms``."""
    return points.groupBy("symbol", *by, time_bucket(width_ms)).agg(
        max_by("price", "event_ms").alias("last_price"),
        avg("price").alias("mean_price"),
        count("*").alias("point_count"),
    )


def minute_prices(ticks: DataFrame) -> DataFrame:
    """Return the per-minute price series used by sparklines and history charts."""
    return downsample(to_points(ticks)).select(
        "symbol",
        to_time("bucket_ms").alias("minute_start"),
        "last_price",
        "mean_price",
        "point_count",
    )


def find_overwritten_trades(ticks: DataFrame) -> DataFrame:
    """Find the hours in which deduplication drops a symbol's trades, with lost volume and means."""
    millisecond_stats = (
        filter_finite_ticks(ticks)
        .withColumn("volume", coalesce(finite_or_null("volume"), lit(0.0)))
        .groupBy("symbol", "event_ms")
        .agg(
            count("*").alias("trades"),
            F.sum("price").alias("price_sum"),
            max_by("price", "seq").alias("price"),
            # Avoid subtraction in the common two-trade case, as it loses precision when a very
            # large volume overwrites a very small one.
            when(count("*") == 2, min_by("volume", "seq"))
            .otherwise(F.sum("volume") - max_by("volume", "seq"))
            .alias("lost_volume"),
        )
    )
    return (
        millisecond_stats.groupBy(
            "symbol", to_time(time_bucket(HOUR)).alias("hour_start")
        )
        .agg(
            F.sum("trades").alias("trade_count"),
            count("*").alias("point_count"),
            F.sum("lost_volume").alias("lost_volume"),
            (F.sum("price_sum") / F.sum("trades")).alias("trade_mean"),
            avg("price").alias("point_mean"),
        )
        .filter(col("trade_count") > col("point_count"))
    )
