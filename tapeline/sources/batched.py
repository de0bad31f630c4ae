"""Append-only streaming tables, whose write cost is proportional to the micro-batch size.

A batch never rewrites stored rows. It updates a key by appending a row that is merged with the
earlier ones on read. Compaction replaces the many small files with the merged rows.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftright
from pyspark.sql.types import LongType

from tapeline.functions.clock import MINUTE
from tapeline.reporting import log_metrics
from tapeline.sources import files
from tapeline.sources.parquet import DATE_PARTITION_PREFIX, ParquetTable
from tapeline.sources.specs import TableSpec

COMPACTION_INTERVAL_CONF = "spark.tapeline.compactEvery"
DEFAULT_COMPACTION_INTERVAL = 200
# A stream compacts a partition only after it grows by this ratio, to limit write amplification.
COMPACTION_GROWTH_RATIO = 0.25
BATCH_PREFIX = "batch-"
CELL_BITS = 15
MAX_CELLS = 5_000
MAX_RANGES = 48


@dataclass(frozen=True)
class CompactionResult:
    """The number of date partitions compacted, with file and row counts before and after."""

    dates: int = 0
    files_before: int = 0
    rows_before: int = 0
    files_after: int = 0
    rows_after: int = 0


class BatchedTable(ParquetTable):
    """A table whose rows keep the ``batch_id`` that appended them until they are compacted.

    Without date partitioning it is a log, which is partitioned by batch and never compacted.
    """

    # Small Parquet pages let ``read_around`` skip nearly all data outside its time ranges.
    write_options = {"parquet.page.row.count.limit": 2000}

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        super().__init__(spark, path, spec)
        self.schema.add("batch_id", LongType())
        if not spec.dated_by:
            self._partitions.append("batch_id")
        self._receipts = self._beside("receipts")

    def current(self) -> DataFrame:
        """Return the current rows, merged by key if the ``TableSpec`` defines ``fold``."""
        return self._folded(self.read_or_empty())

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the stored rows for at least the minutes in ``df``. For the table's writer only.

        Files are sorted by time, so Parquet statistics prune the rest of those date partitions.
        """
        self.finish_interrupted_write()
        cell = shiftright(self._event_ms(), CELL_BITS)
        cells_df = (
            self._dated(df).select(cell, col("event_date").cast("string")).distinct()
        )
        cell_dates = cells_df.take(MAX_CELLS + 1)
        if len(cell_dates) > MAX_CELLS:
            return self.read_dates_of(df)
        stored_df = self.read_dates({day for _, day in cell_dates})
        return stored_df.filter(
            _build_time_range_filter(
                self._event_ms(), sorted(cell for cell, _ in cell_dates)
            )
        )

    def append_batch(self, df: DataFrame, batch_id: int) -> int:
        """Append a micro-batch idempotently: a replayed batch adds no rows.

        The batch is staged and then moved into the table, by a single rename if the table is a log.
        Crash recovery completes the move, so readers never see a row under two file names.
        """
        commit_marker = self._claim_for_stream()
        self.finish_interrupted_write()
        if batch_id <= commit_marker.get():
            # A stateful stream commits its state only when the batch's rows are consumed.
            df.write.format("noop").mode("append").save()
            return 0
        row_count = self._stage_and_publish(df, f"{BATCH_PREFIX}{batch_id}", batch_id)
        interval = int(
            self.spark.conf.get(
                COMPACTION_INTERVAL_CONF, str(DEFAULT_COMPACTION_INTERVAL)
            )
        )
        if self.spec.dated_by and interval and (batch_id + 1) % interval == 0:
            self.compact(COMPACTION_GROWTH_RATIO)
        return row_count

    def compact(self, min_growth: float = 0.0) -> CompactionResult:
        """Compact date partitions whose new bytes exceed ``min_growth`` times their compacted size.

        Compaction does not change the result of ``current`` and is safe to repeat or interrupt.
        Like any write it needs exclusive access, so stop the stream first or let it do the compacting.
        """
        self.finish_interrupted_write()
        file_counts = {}
        for day, file_sizes in self._files_by_date().items():
            new_bytes = sum(
                size
                for name, size in file_sizes.items()
                if name.startswith(BATCH_PREFIX)
            )
            if new_bytes > min_growth * (sum(file_sizes.values()) - new_bytes):
                file_counts[day] = len(file_sizes)
        result = CompactionResult()
        if file_counts:
            stored_df = self.read_dates(file_counts)
            counts_before = sum(file_counts.values()), stored_df.count()
            rows_after = self._stage_and_publish(self._folded(stored_df), "dynamic")
            files_after = sum(
                len(self._data_files(f"{self.path}/{DATE_PARTITION_PREFIX}{day}"))
                for day in file_counts
            )
            result = CompactionResult(
                len(file_counts), *counts_before, files_after, rows_after
            )
        log_metrics(f"{self.spec.name} compaction", **asdict(result))
        return result

    def _folded(self, df: DataFrame) -> DataFrame:
        return (self.spec.fold(df) if self.spec.fold else df).drop(
            "event_date", "batch_id"
        )

    def _claim_for_stream(self) -> files.Mark:
        """Bind the table to the running query and return its last committed batch ID marker.

        A query with a new checkpoint is rejected, because its batch IDs restart from 0 and would
        be mistaken for replays.
        """
        query_id = (
            self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            or "manual"
        )
        commit_marker = files.Mark(self.spark, f"{self._receipts}/{query_id}")
        owner_ids = files.list_directory(self.spark, self._receipts)
        if owner_ids and query_id not in owner_ids:
            raise RuntimeError(
                f"{self.path} was filled by a stream with another checkpoint"
            )
        if commit_marker.get() is None:
            commit_marker.set(-1)
        return commit_marker

    def _publish(self, staged_path: str) -> None:
        dir_name = staged_path.rpartition("/")[2]
        if not dir_name.startswith(BATCH_PREFIX):
            return super()._publish(staged_path)
        files.create_directory(self.spark, self.path)
        for partition in (
            entry
            for entry in files.list_directory(self.spark, staged_path)
            if "=" in entry
        ):
            source = f"{staged_path}/{partition}"
            target = f"{self.path}/{partition}"
            if not self.spec.dated_by:
                files.move(self.spark, source, target)
                continue
            for file_name in self._data_files(source):
                files.move(
                    self.spark,
                    f"{source}/{file_name}",
                    f"{target}/{dir_name}-{file_name}",
                )
        (query_id,) = files.list_directory(self.spark, self._receipts)
        commit_marker = files.Mark(self.spark, f"{self._receipts}/{query_id}")
        commit_marker.set(int(dir_name.removeprefix(BATCH_PREFIX)))


def _build_time_range_filter(event_ms: Column, cells: list[int]) -> Column:
    """Build a filter of minute-aligned ranges covering the sorted cells, split at the widest gaps."""
    gaps = sorted(pairwise(cells), key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    bounds = sorted(
        [*cells[:1], *(bound for gap in gaps for bound in gap), *cells[-1:]]
    )
    predicate = lit(False)
    for first_cell, last_cell in zip(bounds[::2], bounds[1::2]):
        start = first_cell << CELL_BITS
        end = (last_cell + 1) << CELL_BITS
        start = start - start % MINUTE
        end = end + -end % MINUTE
        predicate |= event_ms.between(max(start, -(2**63)), min(end, 2**63) - 1)
    return predicate
