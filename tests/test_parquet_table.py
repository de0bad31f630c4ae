"""Tests for idempotent writes and failure recovery in Parquet tables."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tapeline.functions.clock import DAY, MINUTE
from tapeline.operators.merge import get_latest_by_key
from tapeline.sources import files
from tapeline.sources.batched import BatchedTable, CompactionResult
from tapeline.sources.parquet import ParquetTable
from tapeline.sources.specs import TableSpec
from tests.rows import values

PARTITIONED_SPEC = TableSpec(
    "notes", "name string, ms bigint, text string", ("name", "ms"), dated_by="ms"
)
FIRST_BATCH = [("a", 0, "old"), ("b", 1, "old"), ("a", DAY, "old")]
SECOND_BATCH = [("a", 0, "new"), ("c", 2 * DAY, "new")]
MERGED_ROWS = [
    ("a", 0, "new"),
    ("a", DAY, "old"),
    ("b", 1, "old"),
    ("c", 2 * DAY, "new"),
]


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(rows, PARTITIONED_SPEC.columns)


@pytest.fixture(
    params=[PARTITIONED_SPEC, replace(PARTITIONED_SPEC, dated_by=None)],
    ids=["dated", "undated"],
)
def table(request, spark, tmp_path, frame):
    seeded_table = ParquetTable(spark, tmp_path / "notes", request.param)
    assert seeded_table.upsert(frame(FIRST_BATCH)) == 3
    return seeded_table


def stored(table):
    return values(table.read(), "name", "ms", "text")


def test_upsert_is_idempotent(table, frame):
    assert [table.upsert(frame(rows)) for rows in (SECOND_BATCH, SECOND_BATCH, [])] == [
        2,
        2,
        0,
    ]
    assert stored(table) == MERGED_ROWS


def test_upsert_does_not_rewrite_unaffected_partitions(spark, tmp_path, frame):
    table = ParquetTable(spark, tmp_path / "notes", PARTITIONED_SPEC)
    table.upsert(frame(FIRST_BATCH))
    unaffected_partition = Path(table.path, "event_date=1970-01-02")
    files_before = sorted(unaffected_partition.iterdir())
    table.upsert(frame(SECOND_BATCH))
    assert sorted(unaffected_partition.iterdir()) == files_before


def test_upsert_recovers_from_failed_publish_without_data_loss(
    table, frame, monkeypatch
):
    def clear_partition_and_fail(self, stage):
        partition_dir = Path(
            self.path, "event_date=1970-01-01" if self.spec.dated_by else ""
        )
        for file in partition_dir.glob("*.parquet"):
            file.unlink()
        raise ConnectionError("lost the file system")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ParquetTable, "_publish", clear_partition_and_fail)
        table.upsert(frame(SECOND_BATCH))
    assert ("b", 1, "old") not in stored(table)

    table.upsert(frame(SECOND_BATCH))
    assert stored(table) == MERGED_ROWS
    table.upsert(frame([("a", 0, "newest")]))
    table.upsert(frame([]))
    assert stored(table) == [("a", 0, "newest"), *MERGED_ROWS[1:]]
    assert not list(Path(table.path).with_name("_notes_staging").iterdir())


def test_failed_overwrite_preserves_existing_rows(table, frame):
    with pytest.raises(Exception, match="source is down"):
        table.overwrite(
            frame(SECOND_BATCH).withColumn("text", raise_error("source is down"))
        )
    assert stored(table) == sorted(FIRST_BATCH)


def test_overwrite_of_existing_partitions_writes_each_row_once(spark, tmp_path, frame):
    table = ParquetTable(spark, tmp_path / "notes", PARTITIONED_SPEC)
    assert [table.overwrite(frame(rows)) for rows in (FIRST_BATCH, MERGED_ROWS)] == [
        3,
        4,
    ]
    assert stored(table) == MERGED_ROWS
    assert not (tmp_path / "_notes_staging").exists()


def test_overwrite_drops_partitions_missing_from_input(table, frame):
    table.overwrite(frame(SECOND_BATCH))
    assert stored(table) == SECOND_BATCH


@pytest.mark.parametrize("dated_by", ["ms", None])
def test_append_batch_is_idempotent(spark, tmp_path, frame, dated_by):
    table = BatchedTable(
        spark, tmp_path / "notes", replace(PARTITIONED_SPEC, dated_by=dated_by)
    )
    for batch_id, rows in [
        (0, FIRST_BATCH),
        (1, SECOND_BATCH),
        (1, SECOND_BATCH),
        (2, []),
    ]:
        table.append_batch(frame(rows), batch_id)
    assert stored(table) == sorted(FIRST_BATCH + SECOND_BATCH)
    assert not list(Path(table.path).rglob("batch_id=2"))
    assert not list(Path(table.path).rglob("batch-2-*"))


@pytest.mark.parametrize("batched", [True, False])
def test_files_are_sorted_by_key(spark, tmp_path, frame, batched):
    table = (BatchedTable if batched else ParquetTable)(
        spark, tmp_path / "notes", PARTITIONED_SPEC
    )
    rows = [(name, ms, "") for ms in (3, 1, 2) for name in "bca"]
    if batched:
        table.append_batch(frame(rows), 0)
    else:
        table.upsert(frame(rows))
    (file,) = Path(table.path).rglob("*.parquet")
    written = pq.ParquetFile(file).read(["name", "ms", "text"]).to_pylist()
    assert [tuple(row.values()) for row in written] == sorted(rows)


def test_missing_table_raises_except_with_read_or_empty(spark, tmp_path):
    table = ParquetTable(spark, tmp_path / "absent", PARTITIONED_SPEC)
    assert table.read_or_empty().collect() == []
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        table.read()


@pytest.fixture
def versioned(spark, tmp_path, frame):
    spec = replace(
        PARTITIONED_SPEC,
        fold=lambda df: get_latest_by_key(df, PARTITIONED_SPEC.keys, ["batch_id"]),
    )
    table = BatchedTable(spark, tmp_path / "notes", spec)
    table.append_batch(frame(FIRST_BATCH), 0)
    return table


def fail(*_):
    raise ConnectionError("lost the file system")


def test_retry_completes_partially_written_batch(versioned, frame, monkeypatch):
    move_functions = iter([files.move, fail])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "move", lambda *args: next(move_functions)(*args))
        versioned.append_batch(frame(SECOND_BATCH), 1)
    versioned.append_batch(frame(SECOND_BATCH), 1)
    assert stored(versioned) == sorted(FIRST_BATCH + SECOND_BATCH)


def test_compaction_deduplicates_keys_and_skips_unaffected_partitions(versioned, frame):
    assert versioned.compact() == CompactionResult(2, 2, 3, 2, 3)
    unaffected_partition = Path(versioned.path, "event_date=1970-01-02")
    files_before = sorted(unaffected_partition.iterdir())
    versioned.append_batch(frame(SECOND_BATCH), 1)
    assert values(versioned.current()) == MERGED_ROWS
    assert [versioned.compact(), versioned.compact()] == [
        CompactionResult(2, 3, 4, 2, 3),
        CompactionResult(),
    ]
    assert versioned.append_batch(frame(SECOND_BATCH), 1) == 0
    assert stored(versioned) == values(versioned.current()) == MERGED_ROWS
    assert sorted(unaffected_partition.iterdir()) == files_before


def test_append_batch_completes_interrupted_compaction(
    versioned, frame, monkeypatch, configure
):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ParquetTable, "_publish", fail)
        versioned.compact()
    configure({"spark.tapeline.compactEvery": 2})
    versioned.append_batch(frame(SECOND_BATCH), 1)
    assert stored(versioned) == MERGED_ROWS


def test_read_around_returns_only_minutes_near_batch(spark, tmp_path, frame):
    table = BatchedTable(spark, tmp_path / "notes", PARTITIONED_SPEC)
    table.append_batch(
        frame([("a", ms, "") for ms in range(0, 2 * DAY, MINUTE // 2)]), 0
    )
    minutes = range(0, 2000, 41)
    batch = frame([("b", n * MINUTE + 9, "") for n in minutes])
    nearby_ms = {row.ms for row in table.read_around(batch).collect()}
    assert nearby_ms >= {
        n * MINUTE + offset for n in minutes for offset in (0, MINUTE // 2)
    }
    assert len(nearby_ms) < 6 * len(minutes)
