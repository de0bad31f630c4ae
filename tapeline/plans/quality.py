"""Data quality checks for the feed, the price log and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeline.jobs.cleanup import find_constraint_violations
from tapeline.jobs.lake import validate_log_records
from tapeline.operators import distributions, messages, points, quality, trades
from tapeline.plans.places import create_table, price_log, read_ticks
from tapeline.sources.specs import QUARANTINE, RAW_TICKS
from tapeline.sources.tables import read_table


def normalize_trade_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each captured exchange frame into a tick or a rejection reason."""
    frames = read_table(spark, data_dir, "feed_frames").select("frame_no", "body")
    return messages.decode_frames(frames).distinct()


def tick_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the price log into valid ticks and quarantined records, and return the latter."""
    valid_table = create_table(spark, RAW_TICKS)
    quarantine_table = create_table(spark, QUARANTINE)
    validate_log_records(
        price_log(spark, data_dir).read(), valid_table, quarantine_table
    )
    return quarantine_table.read().select(
        "seq", "log_partition", "log_offset", "reason"
    )


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the price log, which a batch read would silently skip."""
    return quality.offset_gaps(price_log(spark, data_dir).read())


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between tick arrivals that exceed the live-price staleness threshold."""
    return quality.feed_outages(read_ticks(spark, data_dir))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of trade-to-arrival lag, for sizing lookback windows."""
    return distributions.ingest_lag(read_ticks(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier prices more than 2.5% from the median of the ten surrounding trades."""
    return trades.detect_price_spikes(read_ticks(spark, data_dir))


def batch_speed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours where candles and charts differ because trades share a millisecond timestamp."""
    return points.find_overwritten_trades(read_ticks(spark, data_dir))


def candle_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored candle's violations of the serving table constraints."""
    return find_constraint_violations(read_table(spark, data_dir, "prior_candles"))
