"""Jobs that deduplicate append-only tables to one row per key."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from tapeline.operators.candles import PRICES, ohlcv_candles
from tapeline.operators.merge import get_latest_by_key, upsert_with_outcome
from tapeline.operators.profiles import symbol_profiles, upsert_profiles
from tapeline.operators.quality import constraint_violations, row_violations
from tapeline.reporting import log_metrics
from tapeline.sources.parquet import ParquetTable
from tapeline.sources.specs import CANDLES, PROFILES, TableSpec
from tapeline.sources.tables import SCHEMAS
from tapeline.workspace import materialize

MERGED_CANDLES = TableSpec(
    "merged_candles",
    "symbol string, interval_label string, open_time timestamp, open_price double, "
    "high_price double, low_price double, close_price double, volume double, trade_count bigint, "
    "outcome string",
    keys=("symbol", "interval_label", "open_time"),
    dated_by="open_time",
)
NULL_KEY_CANDLES = TableSpec("keyless_candles", SCHEMAS["prior_candles"])
MERGED_PROFILES = replace(PROFILES, columns=f"{PROFILES.columns}, outcome string")


def find_constraint_violations(prior_candles: DataFrame) -> DataFrame:
    """Return an (``id``, ``violation``) row for each serving constraint that a candle violates."""
    candles = prior_candles.withColumnRenamed("interval_label", "interval")
    violating_rows = constraint_violations(candles, CANDLES.keys, CANDLES.max_lengths)
    violations = materialize(violating_rows.select("id", "violation"))
    log_metrics(
        "candle check", **dict(violations.groupBy("violation").count().collect())
    )
    return violations


def merge_candles(
    prior_candles: DataFrame,
    ticks: DataFrame,
    target: ParquetTable,
    quarantine: ParquetTable,
) -> None:
    """Deduplicate prior candles to the latest per key and upsert those computed from ``ticks``.

    Prior rows with a null key are quarantined. The inputs are not modified, so reruns are safe.
    """
    keys = MERGED_CANDLES.keys
    columns = [
        name for name in target.schema.names if name not in ("outcome", "event_date")
    ]
    column_mapping = {
        "interval": "interval_label",
        **{name: f"{name}_price" for name in PRICES},
    }
    has_key = size(row_violations(keys, {})) == 0
    existing = get_latest_by_key(
        prior_candles.filter(has_key), keys, ["created_at", "id"]
    ).select(*columns)
    updates = ohlcv_candles(ticks).withColumnsRenamed(column_mapping).select(*columns)
    log_metrics(
        "candle merge",
        written=target.overwrite(upsert_with_outcome(existing, updates, keys)),
        set_aside=quarantine.overwrite(prior_candles.filter(~has_key)),
    )


def merge_profiles(
    prior_profiles: DataFrame, ticks: DataFrame, target: ParquetTable, as_of: datetime
) -> None:
    """Write one profile per symbol, with the price change since its latest prior profile."""
    existing = get_latest_by_key(prior_profiles, ["symbol"], ["updated_at", "id"])
    profiles = upsert_profiles(existing, symbol_profiles(ticks, as_of))
    log_metrics("profile merge", written=target.overwrite(profiles))
