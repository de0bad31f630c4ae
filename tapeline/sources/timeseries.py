"""Stores for time-series points, which have tags, numeric fields and a millisecond timestamp."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    when,
)

from tapeline.functions.clock import DAY, epoch_ms, from_epoch_ms, to_time
from tapeline.functions.numbers import finite_or_null
from tapeline.operators.points import FIELDS, MEASUREMENT, get_last_write_by_key
from tapeline.operators.ticks import filter_traded_within
from tapeline.sources.batched import BatchedTable, CompactionResult
from tapeline.sources.specs import TableSpec

LINES_PER_REQUEST = 5000
REQUEST_TIMEOUT_SECONDS = 60
# InfluxDB stores timestamps as 64-bit nanoseconds, which overflow in the year 2262.
INFLUX_MAX_MS = 2**63 // 10**6


@dataclass(frozen=True)
class Measurement:
    """A time-series schema. Input rows must have its tags and fields, ``event_ms`` and ``seq``."""

    name: str
    tags: tuple[str, ...]
    fields: tuple[str, ...]

    def points(self, df: DataFrame) -> DataFrame:
        """Deduplicate by tags and ``event_ms``, keeping the row with the highest ``seq``."""
        return get_last_write_by_key(df, [*self.tags, "event_ms"], self.fields)

    def for_readers(self, points_df: DataFrame) -> DataFrame:
        """Select the reader-facing columns: tags, ``event_time`` and fields."""
        return points_df.select(
            *self.tags, to_time("event_ms").alias("event_time"), *self.fields
        )


MARKET_DATA = Measurement(MEASUREMENT, ("symbol",), FIELDS)
PREDICTIONS = Measurement(
    "ml_predictions",
    ("symbol", "trend_direction"),
    ("current_price", "predicted_price", "confidence"),
)


class PointStore:
    """A measurement stored in Parquet, partitioned by date.

    Writes are append-only, so a late point does not rewrite its partition. Multiple writes to the
    same point are deduplicated on read, and compaction discards the superseded ones.
    """

    def __init__(self, spark: SparkSession, root: str, measurement: Measurement):
        self.measurement = measurement
        columns = [
            *(f"{tag} string" for tag in measurement.tags),
            *(f"{name} double" for name in measurement.fields),
            "event_ms bigint, seq bigint",
        ]
        spec = TableSpec(
            measurement.name,
            ", ".join(columns),
            keys=("event_ms", *measurement.tags),
            dated_by="event_ms",
            batched=True,
            fold=measurement.points,
        )
        self.table = BatchedTable(spark, f"{root}/{measurement.name}", spec)

    def append_batch(self, df: DataFrame, batch_id: int) -> int:
        """Append a micro-batch exactly once."""
        return self.table.append_batch(df, batch_id)

    def compact(self) -> CompactionResult:
        """Deduplicate the date partitions with new writes and rewrite them as a few sorted files."""
        return self.table.compact()

    def read(self) -> DataFrame:
        """Read all points, deduplicated."""
        return self.table.current()

    def read_range(self, as_of: datetime, lookback_ms: int) -> DataFrame:
        """Read the points in ``[as_of - lookback_ms, as_of)``, scanning only those partitions."""
        end_ms = epoch_ms(as_of)
        epoch_days = range((end_ms - lookback_ms) // DAY, (end_ms - 1) // DAY + 1)
        stored_df = self.table.read_dates(
            from_epoch_ms(day * DAY).date() for day in epoch_days
        )
        return self.measurement.points(
            filter_traded_within(stored_df, as_of, lookback_ms)
        )


def to_line_protocol(measurement: Measurement) -> Column:
    """Format a point as InfluxDB line protocol, omitting empty tags and non-finite fields.

    The protocol cannot represent a newline, so one is written as its literal escape sequence.
    """

    def format_tag(name: str) -> Column:
        escaped = regexp_replace(name, r"([,= \\])", r"\\$1")
        single_line = replace(escaped, lit("\n"), lit(r"\n"))
        return when(col(name) != "", concat(lit(f"{name}="), single_line))

    field_set = (
        concat(lit(f"{name}="), finite_or_null(name).cast("string"))
        for name in measurement.fields
    )
    series_key = concat_ws(
        ",", lit(measurement.name), *map(format_tag, measurement.tags)
    )
    return concat_ws(
        " ", series_key, concat_ws(",", *field_set), col("event_ms").cast("string")
    )


@dataclass(frozen=True)
class InfluxSink:
    """A sink that writes a measurement to an InfluxDB 2 bucket from the executors over HTTP.

    InfluxDB keeps the last write of each point, so batch replays and task retries are idempotent.
    """

    url: str
    org: str
    bucket: str
    token: str = field(repr=False)
    measurement: Measurement = MARKET_DATA
    send: Callable = urlopen

    def append_batch(self, df: DataFrame, batch_id: int) -> int:
        """Post the points within InfluxDB's timestamp range. A rejected request fails the batch."""
        query = urlencode({"org": self.org, "bucket": self.bucket, "precision": "ms"})
        write_url = f"{self.url.rstrip('/')}/api/v2/write?{query}"
        headers = {"Authorization": f"Token {self.token}", "Content-Type": "text/plain"}
        send = self.send

        def post_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for offset in range(0, len(batch), LINES_PER_REQUEST):
                    lines = batch["line"].slice(offset, LINES_PER_REQUEST).to_pylist()
                    request = Request(write_url, "\n".join(lines).encode(), headers)
                    send(request, timeout=REQUEST_TIMEOUT_SECONDS).close()
                yield pa.record_batch({"posted": [len(batch)]})

        points_df = self.measurement.points(df).filter(
            F.abs("event_ms") < INFLUX_MAX_MS
        )
        lines_df = points_df.select(to_line_protocol(self.measurement).alias("line"))
        return (
            lines_df.mapInArrow(post_batches, "posted long")
            .agg(F.sum("posted"))
            .first()[0]
            or 0
        )
