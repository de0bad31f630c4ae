"""Schemas, keys and partitioning of the tables that the library writes."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tapeline.sources.tables import RULE_COLUMNS, SCHEMAS


@dataclass(frozen=True)
class TableSpec:
    """A table's DDL schema and natural key, which is also the sort order of its files.

    In Parquet, the table is partitioned by ``event_date`` (the UTC date of the ``dated_by`` column)
    and then by the ``split_by`` columns. ``batched`` marks a table that a stream appends to, and
    ``fold`` merges rows that share a key across batches. In a database, ``max_lengths`` limits the
    text columns, the key and ``required`` columns are NOT NULL, and ``defaults`` maps columns to
    their SQL default expressions.
    """

    name: str
    columns: str
    keys: tuple[str, ...] = ()
    split_by: tuple[str, ...] = ()
    dated_by: str | None = None
    batched: bool = False
    fold: Callable[[DataFrame], DataFrame] | None = None
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)


# Maximum symbol and interval label lengths in the serving tables.
MAX_SYMBOL_LENGTH = 20
MAX_LABEL_LENGTH = 5

CANDLES = TableSpec(
    "ohlcv_candles",
    "symbol string, interval string, open_time timestamp, close_time timestamp, open double, "
    "high double, low double, close double, volume double, trade_count bigint, avg_price double, "
    "high_low_pct double, close_change_pct double",
    keys=("symbol", "interval", "open_time"),
    dated_by="open_time",
    max_lengths={"symbol": MAX_SYMBOL_LENGTH, "interval": MAX_LABEL_LENGTH},
)
STATS = TableSpec(
    "market_stats",
    "symbol string, window_label string, window_start timestamp, window_end timestamp, "
    "vwap double, avg_price double, max_price double, min_price double, total_volume double, "
    "trade_count bigint, volatility double",
    keys=("symbol", "window_label", "window_start"),
    dated_by="window_start",
    max_lengths={"symbol": MAX_SYMBOL_LENGTH, "window_label": MAX_LABEL_LENGTH},
)
PROFILES = TableSpec(
    "symbol_profiles",
    "symbol string, last_price double, volume_total double, price_change_pct double, "
    "updated_at timestamp",
    keys=("symbol",),
    max_lengths={"symbol": MAX_SYMBOL_LENGTH},
)
# The database table where an application stores its users' alert rules.
USER_ALERTS = TableSpec(
    "user_alerts",
    f"id bigint, {RULE_COLUMNS}",
    keys=("id",),
    max_lengths={"symbol": MAX_SYMBOL_LENGTH, "alert_type": 20, "alert_condition": 10},
    required=("symbol", "alert_type", "alert_condition"),
    defaults={"is_active": "TRUE"},
)
RULES = TableSpec(
    "alert_rules",
    f"alert_id bigint, {RULE_COLUMNS}, changed_at timestamp",
    keys=("alert_id",),
)

# Raw ticks and points are queried by time range, so their keys start with the event time.
RAW_TICKS = TableSpec(
    "raw_ticks", SCHEMAS["ticks"], keys=("event_ms", "seq"), dated_by="event_ms"
)
STREAMED_TICKS = TableSpec("streamed_ticks", SCHEMAS["ticks"], batched=True)
QUARANTINE = TableSpec(
    "quarantine",
    f"{SCHEMAS['tick_log']}, reason string",
    keys=("seq",),
    dated_by="received_at",
)
MESSAGES = TableSpec(
    "messages",
    "key string, payload binary, seq bigint, received_at timestamp",
    batched=True,
)
FIELD_RECORDS = TableSpec(
    "field_records",
    "measurement string, symbol string, event_time timestamp, field string, field_value double",
    keys=("event_time", "symbol", "field"),
    split_by=("field",),
    dated_by="event_time",
)

# Partial aggregates that a stored summary row needs so new trades can be merged in incrementally.
OPEN_CLOSE_COLUMNS = "first_ms bigint, first_seq bigint, open double, last_ms bigint, last_seq bigint, close double"
PARTIAL_CANDLE_COLUMNS = (
    f"{OPEN_CLOSE_COLUMNS}, high double, low double, volume double, trade_count bigint"
)

HOURLY_SUMMARIES = TableSpec(
    "hourly_summaries",
    f"symbol string, open_time timestamp, {PARTIAL_CANDLE_COLUMNS}",
    keys=("symbol", "open_time"),
    dated_by="open_time",
)
ARRIVAL_TOTALS = TableSpec(
    "arrival_totals",
    "symbol string, arrival_ms bigint, last_ms bigint, last_seq bigint, close double, "
    "volume double",
    keys=("symbol", "arrival_ms"),
    dated_by="arrival_ms",
)
PRICE_SKETCHES = TableSpec(
    "price_sketches",
    "symbol string, day date, trade_count bigint, sketch binary",
    keys=("symbol", "day"),
    split_by=("day",),
)
