"""Helpers for reading plan inputs and creating output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators.rules import normalize_rules
from tapeline.sources.batched import BatchedTable
from tapeline.sources.parquet import ParquetTable
from tapeline.sources.specs import TableSpec
from tapeline.sources.tables import read_table, get_table_path
from tapeline.sources.topics import FolderTopic
from tapeline.workspace import new_scratch_path


def read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed, unfiltered ticks."""
    return read_table(spark, data_dir, "ticks")


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and normalize the user alert rules, without applying edits."""
    return normalize_rules(read_table(spark, data_dir, "user_alerts"))


def price_log(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return a file-backed topic over the archived price records."""
    return FolderTopic(spark, get_table_path(data_dir, "tick_log"))


def create_table(spark: SparkSession, spec: TableSpec) -> ParquetTable:
    """Create a table at a new path under the session's shared scratch directory."""
    table_class = BatchedTable if spec.batched else ParquetTable
    return table_class(spark, new_scratch_path(spark, spec.name), spec)
