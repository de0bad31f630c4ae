"""Message log sources and sinks: a Kafka topic, or a Parquet directory that emulates one.

Both read records with ``seq``, ``log_partition``, ``log_offset``, ``received_at`` and ``payload``,
and both write messages with ``key``, ``payload``, ``seq`` and ``received_at``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, struct

from tapeline.functions.clock import epoch_ms
from tapeline.operators.ticks import filter_received_between
from tapeline.sources.batched import BatchedTable
from tapeline.sources.specs import MESSAGES
from tapeline.sources.tables import SCHEMAS, stream_files
from tapeline.workspace import cached

BATCH_RECORDS_PER_CORE = 1_000_000
MAX_PARTITIONS = 2**16
# Offset-derived sequence numbers start here to avoid colliding with producer-assigned ones.
OFFSET_SEQ_BASE = 2**62


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed message log, used as a topic archive or to run without a broker."""

    spark: SparkSession
    path: str

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the records received in ``[since, until)``."""
        reader = self.spark.read.schema(SCHEMAS["tick_log"]).option(
            "recursiveFileLookup", "true"
        )
        return filter_received_between(reader.parquet(self.path), since, until)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream all existing and new records."""
        return stream_files(self.spark, self.path, SCHEMAS["tick_log"], files_per_batch)

    def append_batch(self, messages: DataFrame, batch_id: int) -> int:
        """Publish a batch exactly once."""
        return BatchedTable(self.spark, self.path, MESSAGES).append_batch(
            messages, batch_id
        )

    def messages(self) -> DataFrame:
        """Return all published messages, including their keys."""
        return BatchedTable(self.spark, self.path, MESSAGES).read_or_empty()


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` go to Spark's Kafka connector, which must be on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self, since: datetime | None = None) -> dict[str, str]:
        """Return batch read options. Expired records are skipped; ``offset_gaps`` detects them."""
        start_options = {"startingOffsets": "earliest"}
        if since is not None:
            start_options = {
                "startingTimestamp": str(epoch_ms(since)),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return self._subscription(failOnDataLoss="false", **start_options)

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the records received in ``[since, until)`` without fetching earlier ones.

        Records are identified by partition and offset. Producers may reuse a ``seq``, so records
        are not deduplicated on it.
        """
        kafka_df = (
            self.spark.read.format("kafka").options(**self.read_options(since)).load()
        )
        return filter_received_between(from_kafka_rows(kafka_df), since, until)

    def stream_options(self) -> dict[str, str]:
        """Return streaming read options, with the micro-batch size limit scaled to the cluster."""
        max_offsets = (
            BATCH_RECORDS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return self._subscription(
            startingOffsets="latest", maxOffsetsPerTrigger=str(max_offsets)
        )

    def stream(self) -> DataFrame:
        """Stream records from the latest offsets, or resume from the job's checkpoint."""
        options = self.stream_options()
        return from_kafka_rows(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def append_batch(self, messages: DataFrame, batch_id: int) -> int:
        """Publish a batch at least once. The key and the ``seq`` header identify duplicates."""
        with cached(to_kafka_rows(messages)) as kafka_df:
            kafka_df.write.format("kafka").options(**self._with(topic=self.name)).save()
            return kafka_df.count()

    def _subscription(self, **defaults: str) -> dict[str, str]:
        return self._with(subscribe=self.name, includeHeaders="true", **defaults)

    def _with(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


Topic = FolderTopic | KafkaTopic


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the log record schema.

    ``seq`` is read from the header of that name, so it preserves capture order and is stable
    across redeliveries. If the header is missing, it is derived from the partition and offset.
    """
    seq_header = get(F.filter("headers", lambda header: header["key"] == "seq"), 0)[
        "value"
    ]
    fallback_seq = OFFSET_SEQ_BASE + col("offset") * MAX_PARTITIONS + col("partition")
    return kafka_df.select(
        coalesce(seq_header.cast("string").try_cast("long"), fallback_seq).alias("seq"),
        col("partition").cast("long").alias("log_partition"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("received_at"),
        col("value").alias("payload"),
    )


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka connector's write schema."""
    seq = col("seq").cast("string").cast("binary")
    header = struct(lit("seq").alias("key"), seq.alias("value"))
    return messages.select(
        "key", col("payload").alias("value"), array(header).alias("headers")
    )


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://servers/name?option=value``, else a ``FolderTopic``."""
    parts = urlsplit(uri)
    if parts.scheme != "kafka":
        return FolderTopic(spark, uri)
    return KafkaTopic(
        spark, parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query))
    )
