"""Replay archived records through the streaming jobs to reproduce their output."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tapeline.functions.clock import timestamp_literal
from tapeline.operators.rules import apply_edits
from tapeline.sources.parquet import ParquetTable
from tapeline.sources.specs import RULES
from tapeline.sources.timeseries import PointStore
from tapeline.sources.topics import FolderTopic, Topic
from tapeline.streaming.alerts import start_alerts
from tapeline.streaming.ingest import start_market_data
from tapeline.streaming.run import Sink, StreamRun
from tapeline.workspace import new_scratch_path


def replay_market_data(
    archive: Topic,
    store: PointStore,
    stop_times: Sequence[datetime],
    batches_per_run: int = 3,
) -> None:
    """Stream the archive into ``store``, compacting it at each of ``stop_times`` and at the end.

    Each run between stops resumes from the same checkpoint and processes roughly
    ``batches_per_run`` micro-batches.
    """
    spark = store.table.spark
    scratch_dir = new_scratch_path(spark, "market_data_replay")
    log = FolderTopic(spark, f"{scratch_dir}/log")
    run = StreamRun(f"{scratch_dir}/progress")
    files_per_batch = spark.sparkContext.defaultParallelism
    for batch_id, time_range in enumerate(pairwise([None, *sorted(stop_times), None])):
        archived_records = archive.read(*time_range)
        records = archived_records.repartitionByRange(
            batches_per_run * files_per_batch, "received_at"
        )
        if log.append_batch(records.withColumn("key", lit(None)), batch_id):
            start_market_data(
                log.stream(files_per_batch), store, run
            ).awaitTermination()
        store.compact()


def replay_alerts(
    archive: Topic,
    rules: DataFrame,
    edits: DataFrame,
    sync_times: Sequence[datetime],
    topic: Sink,
) -> None:
    """Replay the archive through a single alert query, updating its rule table while it runs.

    At each of ``sync_times``, the edits made before that time are merged into the rule table.
    """
    spark = rules.sparkSession
    scratch_dir = new_scratch_path(spark, "alert_replay")
    log = FolderTopic(spark, f"{scratch_dir}/log")
    rule_table = ParquetTable(spark, f"{scratch_dir}/rules", RULES)
    time_ranges = list(pairwise([None, *sorted(sync_times), None]))

    def publish_batch(batch_id: int) -> None:
        log.append_batch(
            archive.read(*time_ranges[batch_id]).withColumn("key", lit(None)), batch_id
        )

    rule_table.append(rules.withColumn("changed_at", lit(None)))
    publish_batch(0)
    run = StreamRun(f"{scratch_dir}/progress", every="0 seconds")
    query = start_alerts(log.stream(), rule_table.read, topic, run)
    try:
        query.processAllAvailable()
        for batch_id, (start, _) in enumerate(time_ranges[1:], 1):
            rule_table.merge(
                edits.filter(col("edited_at") < timestamp_literal(start)), apply_edits
            )
            publish_batch(batch_id)
            query.processAllAvailable()
    finally:
        query.stop()
