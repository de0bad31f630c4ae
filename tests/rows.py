"""Helpers for building small test DataFrames. All symbols and prices are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from tapeline.functions.clock import epoch_ms, from_epoch_ms
from tapeline.sources.tables import SCHEMAS

START_MS = epoch_ms(datetime(2024, 1, 1, tzinfo=timezone.utc))

# (symbol, price, volume, offset in ms from START_MS), ordered by sequence number.
SAMPLE_TRADES = [
    ("AAAUSDT", 110.0, 2.0, 30_000),
    ("AAAUSDT", 100.0, 1.0, 0),
    ("AAAUSDT", 90.0, 1.0, 60_000),
    ("AAAUSDT", 104.0, 3.0, 3_599_999),
    ("AAAUSDT", 105.0, 3.0, 3_599_999),
    ("AAAUSDT", 120.0, 0.5, 3_600_000),
    ("BBBUSDT", 50.0, 0.0, 1_000),
    ("BBBUSDT", 40.0, None, 120_000),
    ("TINYUSDT", 0.00001, 1_000_000.0, 5_000),
    ("ZEROUSDT", 0.0, 1.0, 0),
    ("ZEROUSDT", 2.0, 1.0, 60_000),
    (None, 1.0, 1.0, 0),
    ("AAAUSDT", None, 9.0, 0),
]


def at(offset_ms: int) -> datetime:
    """Return the timestamp `offset_ms` milliseconds after `START_MS`."""
    return from_epoch_ms(START_MS + offset_ms)


def make_tick_rows(trades: Iterable[tuple], first_seq: int = 1) -> list[tuple]:
    """Build sequentially numbered ticks from (symbol, price, volume, offset) with no ingest lag."""
    return [
        (seq, symbol, price, volume, START_MS + offset, at(offset))
        for seq, (symbol, price, volume, offset) in enumerate(trades, first_seq)
    ]


def make_ticks(
    spark: SparkSession, trades: Iterable[tuple] = SAMPLE_TRADES
) -> DataFrame:
    """Build a ticks DataFrame from (symbol, price, volume, offset) tuples."""
    return spark.createDataFrame(make_tick_rows(trades), SCHEMAS["ticks"])


def make_rules(spark: SparkSession, rules: Iterable[tuple]) -> DataFrame:
    """Build one user's rules from (symbol, type, condition, target, is_active), with IDs from 1."""
    rows = [(alert_id, 1, *rule, at(0)) for alert_id, rule in enumerate(rules, 1)]
    return spark.createDataFrame(rows, SCHEMAS["user_alerts"]).withColumnRenamed(
        "id", "alert_id"
    )


def values(df: DataFrame, *names: str) -> list[tuple]:
    """Collect the named columns as sorted tuples, with timestamps as ms offsets from `START_MS`."""
    timestamp_cols = {name for name, dtype in df.dtypes if dtype == "timestamp"}
    columns = (
        unix_millis(n) - START_MS if n in timestamp_cols else n
        for n in names or df.columns
    )
    rows = map(tuple, df.select(*columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
