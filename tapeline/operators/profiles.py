"""Per-symbol aggregates over the full history: profiles and the trade report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, when

from tapeline.functions.clock import timestamp_literal, is_valid_epoch_ms, to_time
from tapeline.functions.numbers import pct_change_or_zero, round_to
from tapeline.operators.candles import mean_price
from tapeline.operators.merge import upsert_with_outcome
from tapeline.operators.ranking import with_rank
from tapeline.operators.summaries import (
    merge_summaries,
    compute_partial_summaries,
    summarize,
)
from tapeline.operators.ticks import filter_valid_ticks
from tapeline.workspace import materialize

REPORT_SYMBOL_LIMIT = 20


def aggregate_symbol_totals(partial_summaries: DataFrame) -> DataFrame:
    """Merge partial summaries of disjoint ticks into one per symbol, adding ``earliest_ms``."""
    return merge_summaries(
        partial_summaries, "symbol", also=[F.min("first_ms").alias("earliest_ms")]
    )


def to_profiles(totals: DataFrame, as_of: datetime) -> DataFrame:
    """Convert each symbol's ``close`` and ``volume`` to an initial profile with no price change."""
    return totals.select(
        "symbol",
        col("close").alias("last_price"),
        col("volume").alias("volume_total"),
        lit(0.0).alias("price_change_pct"),
        timestamp_literal(as_of).alias("updated_at"),
    )


def symbol_profiles(ticks: DataFrame, as_of: datetime) -> DataFrame:
    """Return each symbol's last price and total volume. Ticks with a null time sort first."""
    return to_profiles(summarize(filter_valid_ticks(ticks), "symbol"), as_of)


def upsert_profiles(existing: DataFrame, profiles: DataFrame) -> DataFrame:
    """Upsert profiles, adding the ``outcome`` and the price change from the existing profile."""
    merged = upsert_with_outcome(
        existing, profiles.drop("price_change_pct"), ["symbol"]
    )
    change = pct_change_or_zero("replaced.last_price", "last_price")
    return merged.withColumn("price_change_pct", change).select(
        *profiles.columns, "outcome"
    )


def to_trade_summary(totals: DataFrame) -> DataFrame:
    """Convert the output of ``aggregate_symbol_totals`` to the trade report schema."""
    return totals.select(
        "symbol",
        col("trade_count").alias("total_trades"),
        round_to(mean_price(), 4).alias("avg_price"),
        round_to("volume", 2).alias("total_volume"),
        to_time("earliest_ms").alias("earliest_record"),
        to_time("last_ms").alias("latest_record"),
    )


def summarize_trades(ticks: DataFrame) -> DataFrame:
    """Return each symbol's trade count, mean price, volume and range of valid timestamps."""
    valid_event_ms = when(is_valid_epoch_ms("event_ms"), col("event_ms"))
    clean_ticks = filter_valid_ticks(ticks).withColumn("event_ms", valid_event_ms)
    return to_trade_summary(
        aggregate_symbol_totals(compute_partial_summaries(clean_ticks, "symbol"))
    )


def rank_by_volume(summary: DataFrame) -> DataFrame:
    """Add ``volume_rank`` to ``summarize_trades`` output: highest volume first, ties by symbol."""
    return with_rank(materialize(summary), "total_volume", "symbol", name="volume_rank")


def get_top_by_volume(
    summary: DataFrame, top_n: int = REPORT_SYMBOL_LIMIT
) -> DataFrame:
    """Return the ``top_n`` rows of ``summarize_trades`` output by volume, in rank order."""
    return summary.orderBy(desc_nulls_last("total_volume"), "symbol").limit(top_n)
