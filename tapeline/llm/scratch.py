"""Intermediate tables in the shared directory, deleted as soon as a job no longer needs them."""

from __future__ import annotations

import atexit
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tapeline.sources.files import ScratchDirectory
from tapeline.workspace import get_shared_dir

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A single row can be several megabytes, so the writer must check its buffer size frequently.
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}


class ScratchStore:
    """Checkpoints a job's intermediate results, so executor loss only affects the current step."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folders: dict[DataFrame, ScratchDirectory] = {}

    def __enter__(self) -> ScratchStore:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.free(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet, release its upstream shuffle files, and read it back."""
        scratch_dir = ScratchDirectory(self.spark, get_shared_dir(self.spark))
        try:
            with releasing_shuffles(self.spark):
                df.write.options(**WRITE_OPTIONS).parquet(scratch_dir.path)
        except BaseException:
            scratch_dir.remove()
            raise
        stored_df = self.spark.read.schema(df.schema).parquet(scratch_dir.path)
        self._folders[stored_df] = scratch_dir
        return stored_df

    def free(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``."""
        for table in tables:
            self._folders.pop(table).remove()

    def keep(self, *tables: DataFrame) -> None:
        """Defer deletion until process exit, for tables that the job's result still reads."""
        for table in tables:
            atexit.register(self._folders.pop(table).remove)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make each action in the block delete its shuffle files as soon as it completes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
