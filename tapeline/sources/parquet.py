"""Partitioned Parquet tables with retry-safe writes. Each table supports one writer at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, floor, lit, unix_millis
from pyspark.sql.types import DateType, StructType, TimestampType

from tapeline.functions.clock import HOUR, to_date
from tapeline.operators.merge import upsert
from tapeline.sources import files
from tapeline.sources.specs import TableSpec
from tapeline.workspace import cached

TIME_BUCKET_MS = 4 * HOUR
DATE_PARTITION_PREFIX = "event_date="
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]
# "append" adds files, "dynamic" overwrites only the partitions written, "static" overwrites all.
WriteMode = Literal["append", "dynamic", "static"]

# This process's unpublished staging directories. It never deletes those of other processes.
_staging_dirs: dict[str, files.ScratchDirectory] = {}


class ParquetTable:
    """A directory of Parquet files defined by a ``TableSpec``. Writes return their row count."""

    write_options: dict[str, int] = {}

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.spec = spec
        self.schema = StructType.fromDDL(spec.columns)
        self._partitions = list(spec.split_by)
        if spec.dated_by:
            self.schema.add("event_date", DateType())
            self._partitions.insert(0, "event_date")
        self._staging = self._beside("staging")

    def exists(self) -> bool:
        """Return whether the table has been written yet."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows, including the partition columns. Fails if the table does not exist."""
        return self._read_folders([self.path])

    def read_or_empty(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        return self._read_folders([self.path] if self.exists() else [])

    def read_dates(self, dates: Iterable[date | str | None]) -> DataFrame:
        """Read only the given date partitions. ``None`` selects the null partition."""
        selected_dates = {
            str(day or NULL_PARTITION_VALUE) for day in dates
        }.intersection(self._stored_dates())
        return self._read_folders(
            [
                f"{self.path}/{DATE_PARTITION_PREFIX}{day}"
                for day in sorted(selected_dates)
            ]
        )

    def read_dates_from(self, start_date: date) -> DataFrame:
        """Read the date partitions on or after ``start_date``."""
        stored_dates = self._stored_dates()
        # Years after 9999, which a faulty clock can produce, are written with a leading plus sign.
        selected_dates = (
            day
            for day in stored_dates
            if day >= start_date.isoformat() or day.startswith("+")
        )
        return self.read_dates(
            day for day in selected_dates if day != NULL_PARTITION_VALUE
        )

    def read_dates_of(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions for the dates present in ``df``."""
        return self.read_dates(self._rows_per_date(df))

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table with ``df``, keeping the old rows until the new ones are written.

        Date partitions are written once and swapped in one at a time, so retry a failed overwrite.
        A second write is needed only to drop existing partitions that received no new rows.
        """
        self.finish_interrupted_write()
        if not self.exists():
            return self._write(df, "append")
        if self._partitions != ["event_date"]:
            return self._stage_and_publish(df, "static")
        files_before = self._files_by_date()
        row_count = self._write(df, "dynamic")
        files_after = self._files_by_date()
        rewritten_dates = [
            day for day in files_after if files_after[day] != files_before.get(day)
        ]
        if len(rewritten_dates) < len(files_after):
            self._stage_and_publish(self.read_dates(rewritten_dates), "static")
        return row_count

    def append(self, df: DataFrame) -> int:
        """Append ``df`` without checking for duplicate keys."""
        self.finish_interrupted_write()
        return self._write(df, "append")

    def upsert(self, df: DataFrame) -> int:
        """Upsert ``df`` by key. Its keys must be unique."""
        return self.merge(
            df,
            lambda stored_df, updates_df: upsert(stored_df, updates_df, self.spec.keys),
        )

    def merge(self, updates_df: DataFrame, merge_fn: MergeFunction) -> int:
        """Rewrite the date partitions in ``updates_df`` as ``merge_fn(stored_df, updates_df)``.

        Other partitions are neither read nor written.
        """
        self.finish_interrupted_write()
        updates_df = self._dated(updates_df)
        if not self.exists():
            return self._write(merge_fn(self.read_or_empty(), updates_df), "dynamic")

        with cached(updates_df):
            counts_by_date = self._rows_per_date(updates_df)
            if not counts_by_date:
                return 0
            stored_df = (
                self.read_dates(counts_by_date) if self.spec.dated_by else self.read()
            )
            self._stage_and_publish(merge_fn(stored_df, updates_df), "dynamic")
        return sum(counts_by_date.values())

    def finish_interrupted_write(self) -> None:
        """Publish any data that an earlier write staged but did not finish publishing."""
        for name in files.list_directory(self.spark, self._staging):
            staging_path = f"{self._staging}/{name}"
            entries = files.list_directory(self.spark, staging_path)
            if "_READY" in entries and "_DONE" not in entries:
                (dir_name,) = entries.keys() - {"_READY"}
                self._publish(f"{staging_path}/{dir_name}")
                if staging_path in _staging_dirs:
                    _staging_dirs.pop(staging_path).remove(first="_READY")
                else:
                    files.touch(self.spark, f"{staging_path}/_DONE")

    def _stage_and_publish(
        self, df: DataFrame, dir_name: str, batch_id: int | None = None
    ) -> int:
        """Write to a staging directory and then publish, because replacing files is not atomic."""
        staging_dir = files.ScratchDirectory(self.spark, self._staging)
        try:
            row_count = self._write(
                df, "append", f"{staging_dir.path}/{dir_name}", batch_id
            )
        except BaseException:
            staging_dir.remove()
            raise
        _staging_dirs[staging_dir.path] = staging_dir
        files.touch(self.spark, f"{staging_dir.path}/_READY")
        self.finish_interrupted_write()
        return row_count

    def _publish(self, staged_path: str) -> None:
        """Copy staged rows into the table, using their directory name as the ``WriteMode``."""
        staged_df = self.spark.read.schema(self.schema).parquet(staged_path)
        self._save(self._sorted(staged_df), staged_path.rpartition("/")[2], self.path)

    def _beside(self, suffix: str) -> str:
        """Return a sibling path, underscore-prefixed so Spark skips it when reading the parent."""
        parent, separator, name = self.path.rpartition("/")
        return f"{parent}{separator}_{name}_{suffix}"

    def _stored_dates(self) -> list[str]:
        names = files.list_directory(self.spark, self.path)
        return [
            name.removeprefix(DATE_PARTITION_PREFIX)
            for name in names
            if name.startswith(DATE_PARTITION_PREFIX)
        ]

    def _data_files(self, directory: str) -> dict[str, int]:
        file_sizes = files.list_directory(self.spark, directory)
        return {
            name: size for name, size in file_sizes.items() if name.endswith(".parquet")
        }

    def _files_by_date(self) -> dict[str, dict[str, int]]:
        partition_paths = {
            day: f"{self.path}/{DATE_PARTITION_PREFIX}{day}"
            for day in self._stored_dates()
        }
        return {day: self._data_files(path) for day, path in partition_paths.items()}

    def _read_folders(self, paths: list[str]) -> DataFrame:
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {f.dataType.simpleString()}) `{f.name}`"
                for f in self.schema
            )
            return self.spark.range(0).selectExpr(*null_exprs).filter("false")
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def _rows_per_date(self, df: DataFrame) -> dict[str | None, int]:
        date_column = col("event_date") if self.spec.dated_by else lit(None)
        return dict(
            self._dated(df).groupBy(date_column.cast("string")).count().collect()
        )

    def _event_ms(self) -> Column:
        name = self.spec.dated_by
        return (
            unix_millis(name)
            if self.schema[name].dataType == TimestampType()
            else col(name)
        )

    def _dated(self, df: DataFrame) -> DataFrame:
        if self.spec.dated_by is None:
            return df
        return df.withColumn("event_date", to_date(self._event_ms()))

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort the rows for writing.

        Rebalancing writes a small time bucket as one file and splits a skewed one across tasks.
        """
        if self.spec.dated_by:
            bucketed_df = df.withColumn(
                "stretch", floor(self._event_ms() / TIME_BUCKET_MS)
            )
            df = bucketed_df.hint("rebalance", "stretch", *self.spec.split_by).drop(
                "stretch"
            )
        elif self.spec.split_by:
            df = df.hint("rebalance", *self.spec.split_by)
        return self._sorted(df)

    def _sorted(self, df: DataFrame) -> DataFrame:
        partition_columns = [name for name in self._partitions if name != "batch_id"]
        return (
            df.sortWithinPartitions(*partition_columns, *self.spec.keys)
            if self.spec.keys
            else df
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        fields = (field for field in self.schema if field.name != "batch_id")
        cast_exprs = (
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in fields
        )
        return self._dated(df).selectExpr(*cast_exprs)

    def _write(
        self,
        df: DataFrame,
        mode: WriteMode,
        path: str | None = None,
        batch_id: int | None = None,
    ) -> int:
        observation = Observation()
        df = self._arranged(self._conformed(df)).observe(
            observation, count("*").alias("rows")
        )
        if "batch_id" in self.schema.names:
            # Add it last so the writer sees that it is a constant and skips an extra sort.
            df = df.withColumn("batch_id", lit(batch_id).cast("long"))
        self._save(df, mode, path or self.path)
        return observation.get["rows"]

    def _save(self, df: DataFrame, mode: WriteMode, path: str) -> None:
        writer = df.write.options(**self.write_options).mode("append")
        if mode != "append":
            writer = writer.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.partitionBy(self._partitions).parquet(path)
