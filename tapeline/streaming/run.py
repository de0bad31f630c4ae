"""Checkpoint and trigger configuration for streaming queries, and the sink protocol."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapeline.reporting import log_metrics
from tapeline.workspace import short_lived

BatchHandler = Callable[[DataFrame, int], Mapping[str, int]]


class Sink(Protocol):
    """A topic, table or point store. Its last batch is redelivered after a failure."""

    def append_batch(self, df: DataFrame, batch_id: int, /) -> int:
        """Write a batch and return the number of rows written."""


@dataclass(frozen=True)
class StreamRun:
    """A streaming job's checkpoint location and trigger interval, such as '2 seconds'.

    If ``every`` is unset, the job processes all available data and stops. It resumes when restarted
    with the same ``checkpoint``. Sinks identify batches by ID, so each is tied to one checkpoint.
    """

    checkpoint: str
    every: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query that writes to one of Spark's built-in sinks."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self,
        job_name: str,
        df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` on each batch and logs the metrics it returns."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived(batch_df.sparkSession):
                log_metrics(job_name, batch=batch_id, **handler(batch_df, batch_id))

        return self.start(
            df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def append_to(self, job_name: str, df: DataFrame, sink: Sink) -> StreamingQuery:
        """Start a query that appends each batch to ``sink`` and logs the number of rows written."""
        return self.for_each_batch(
            job_name,
            df,
            lambda batch_df, batch_id: {
                "written": sink.append_batch(batch_df, batch_id)
            },
        )
