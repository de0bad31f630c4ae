"""Data lake of raw ticks and batch-layer outputs, stored as date-partitioned Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_millis

from tapeline.functions.clock import from_epoch_ms
from tapeline.operators.candles import STORED_INTERVALS
from tapeline.operators.messages import decode_records, parse_ticks
from tapeline.operators.ticks import filter_received_between, filter_valid_ticks
from tapeline.reporting import log_metrics
from tapeline.sources.files import Mark
from tapeline.sources.parquet import ParquetTable
from tapeline.sources.specs import ARRIVAL_TOTALS, CANDLES, PROFILES, RAW_TICKS, STATS
from tapeline.workspace import cached


class Lake:
    """The six lake datasets under one root: raw ticks, profiles and per-interval candles and stats.

    Also stores incremental refresh state: ``totals`` aggregates the raw ticks by arrival time, and
    ``loaded_until`` is the high-water mark of the last completed run, in epoch milliseconds.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.raw = ParquetTable(spark, f"{root}/raw/ticks", RAW_TICKS)
        self.profiles = ParquetTable(spark, f"{root}/profiles", PROFILES)
        self.totals = ParquetTable(spark, f"{root}/state/totals", ARRIVAL_TOTALS)
        self.loaded_until = Mark(spark, f"{root}/state/loaded_until")
        self.candles = {
            label: ParquetTable(spark, f"{root}/candles/{label}", CANDLES)
            for label in STORED_INTERVALS
        }
        self.stats = {
            label: ParquetTable(spark, f"{root}/stats/{label}", STATS)
            for label in STORED_INTERVALS
        }


def append_new(table: ParquetTable, df: DataFrame) -> int:
    """Append rows not already in the table, comparing all columns because ``seq`` may be reused.

    Existing files are never rewritten, and a retry after an interruption adds only missing rows.
    The comparison is limited to the date partitions and arrival times relevant to ``df``.
    """
    table.finish_interrupted_write()
    if not table.exists():
        return table.append(df)
    with cached(df):
        earliest_ms = df.agg(unix_millis(F.min("received_at"))).first()[0]
        if earliest_ms is None:
            return 0
        existing = filter_received_between(
            table.read_dates_of(df), from_epoch_ms(earliest_ms)
        )
        existing = existing.drop("event_date")
        return table.append(df.select(*existing.columns).exceptAll(existing))


def load_raw_ticks(records: DataFrame, raw_table: ParquetTable) -> int:
    """Append the valid ticks from price-log records. Overlapping loads do not create duplicates."""
    rows_added = append_new(raw_table, filter_valid_ticks(parse_ticks(records)))
    log_metrics("raw load", ticks_added=rows_added)
    return rows_added


def validate_log_records(
    records: DataFrame, accepted: ParquetTable, quarantine: ParquetTable
) -> None:
    """Write valid records to ``accepted`` and the rest to ``quarantine`` with a reject reason."""
    with cached(decode_records(records)) as decoded:
        log_metrics(
            "log screening",
            accepted=append_new(accepted, decoded.filter(col("reason").isNull())),
            quarantined=append_new(
                quarantine, decoded.filter(col("reason").isNotNull())
            ),
        )
