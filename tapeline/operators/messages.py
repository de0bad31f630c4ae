"""Parsing and serialization of messages: exchange frames, ticks and alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    regexp_replace,
    size,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from tapeline.functions.json import parse_decimal, evaluate_once, parse_object
from tapeline.functions.numbers import finite_or_null, is_finite

# JSON schemas of a price-log payload and an exchange frame. In a frame, s, p, q and E are the
# symbol, price, quantity and event time.
TICK_PAYLOAD_SCHEMA = "symbol string, price double, volume double, timestamp bigint"
FRAME_SCHEMA = "data struct<s string, p string, q string, E bigint>"

# Spark parses these tokens as numbers even when they are quoted.
QUOTED_NON_FINITE_PATTERN = r'"(NaN|[+-]?Infinity|[+-]INF)"'


def _parse_payload_number(field_name: str) -> Column:
    value = col("message")[field_name]
    sanitized_json = regexp_replace(
        col("payload").cast("string"), QUOTED_NON_FINITE_PATTERN, '""'
    )
    return when(
        ~is_finite(value), parse_object(sanitized_json, TICK_PAYLOAD_SCHEMA)[field_name]
    ).otherwise(value)


def decode_records(records: DataFrame) -> DataFrame:
    """Add tick fields to price-log records, with a rejection ``reason`` if invalid for candles."""
    payload_text = try_validate_utf8(col("payload").cast("string"))
    reason = (
        when(col("payload").isNull() | (octet_length("payload") == 0), "empty")
        .when(col("message").isNull(), "malformed")
        .when(col("symbol").isNull(), "no_symbol")
        .when(col("price").isNull(), "no_price")
        .when(col("event_ms").isNull(), "no_time")
    )
    tick_fields = {
        "symbol": col("message.symbol"),
        "price": _parse_payload_number("price"),
        "volume": _parse_payload_number("volume"),
        "event_ms": col("message.timestamp"),
    }
    return (
        records.withColumn(
            "message", evaluate_once(parse_object(payload_text, TICK_PAYLOAD_SCHEMA))
        )
        .withColumns(tick_fields)
        .withColumn("reason", reason)
        .drop("message")
    )


def parse_ticks(records: DataFrame) -> DataFrame:
    """Parse each price-log record into a tick, with nulls for unparseable fields."""
    return decode_records(records).select(
        "seq", "symbol", "price", "volume", "event_ms", "received_at"
    )


def decode_frames(frames: DataFrame) -> DataFrame:
    """Parse each exchange frame's ``body`` into an ``outcome`` and, if it is 'ok', tick fields."""
    trade = col("frame.data")
    has_known_key = coalesce(trade["p"], trade["q"], trade["s"]).isNotNull()
    data_key_count = size(parse_object("body", "data map<string, string>")["data"])
    outcome = (
        when(col("frame").isNull(), "malformed")
        .when(trade.isNull() | (~has_known_key & (data_key_count == 0)), "no_data")
        .when(finite_or_null("price").isNull(), "bad_price")
        .when(finite_or_null("volume").isNull(), "bad_volume")
        .otherwise("ok")
    )
    tick_fields = {
        "symbol": trade["s"],
        "price": parse_decimal(trade["p"]),
        "volume": parse_decimal(trade["q"]),
        "event_ms": trade["E"],
    }
    return (
        frames.withColumn("frame", evaluate_once(parse_object("body", FRAME_SCHEMA)))
        .withColumns(tick_fields)
        .withColumn("outcome", evaluate_once(outcome))
        .select(
            *(name for name in frames.columns if name != "body"),
            "outcome",
            *(
                when(col("outcome") == "ok", col(name)).alias(name)
                for name in tick_fields
            ),
        )
    )


def _build_messages(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """Build topic messages. ``seq`` and ``received_at`` identify each message's source record."""
    return df.select(
        key.cast("string").alias("key"),
        value.cast("binary").alias("payload"),
        "seq",
        "received_at",
    )


def serialize_ticks(ticks: DataFrame) -> DataFrame:
    """Serialize ticks as price-log messages, unkeyed so a hot symbol spans all partitions."""
    fields = struct("symbol", "price", "volume", col("event_ms").alias("timestamp"))
    return _build_messages(
        ticks, lit(None), to_json(fields, {"ignoreNullFields": "false"})
    )


ALERT_MESSAGE_SCHEMA = (
    "alert_id bigint, user_id bigint, symbol string, alert_type string, alert_condition string, "
    "target_value double, seq bigint, price double, volume double, timestamp bigint"
)


def serialize_alerts(alerts: DataFrame) -> DataFrame:
    """Serialize alerts as messages keyed by rule id, with all non-null tick and rule fields.

    ``alert_id`` and ``seq`` uniquely identify an alert, so consumers can deduplicate redeliveries.
    """
    payload = to_json(struct("*"), {"timeZone": "UTC"})
    return _build_messages(
        alerts.withColumnRenamed("event_ms", "timestamp"), col("alert_id"), payload
    )


def parse_alerts(messages: DataFrame) -> DataFrame:
    """Parse published alerts into typed rows, each with its ``message_key``."""
    alert = parse_object(col("payload").cast("string"), ALERT_MESSAGE_SCHEMA)
    return (
        messages.withColumn("alert", evaluate_once(alert))
        .select(col("key").alias("message_key"), "alert.*", "received_at")
        .withColumnRenamed("timestamp", "event_ms")
    )
