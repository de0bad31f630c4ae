"""Input tables, each stored as a ``<name>.parquet`` file or directory in one data directory."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, unix_micros, unix_millis

from tapeline.sources import files
from tapeline.workspace import new_scratch_path

FILES_PER_BATCH_SETTING = "spark.tapeline.filesPerBatch"
BATCH_BYTES_PER_CORE = 256 * 2**20

RULE_COLUMNS = (
    "user_id bigint, symbol string, alert_type string, alert_condition string, "
    "target_value double, is_active boolean"
)
TICK_COLUMNS = "seq bigint, symbol string, price double, volume double, event_ms bigint, received_at timestamp"
SCHEMAS = {
    "ticks": TICK_COLUMNS,
    "smallcap_ticks": TICK_COLUMNS,
    "tick_log": (
        "seq bigint, log_partition bigint, log_offset bigint, received_at timestamp, payload binary"
    ),
    "feed_frames": "frame_no bigint, received_at timestamp, body string",
    "watch_list": "pair_name string",
    "user_alerts": f"id bigint, {RULE_COLUMNS}, created_at timestamp",
    "alert_edits": (
        f"edit_id bigint, alert_id bigint, edit_kind string, edited_at timestamp, {RULE_COLUMNS}"
    ),
    "prior_candles": (
        "id bigint, symbol string, interval_label string, open_time timestamp, "
        "close_time timestamp, open_price double, high_price double, low_price double, "
        "close_price double, volume double, trade_count bigint, avg_price double, "
        "created_at timestamp"
    ),
    "prior_profiles": (
        "id bigint, symbol string, last_price double, volume_total double, updated_at timestamp"
    ),
    "view_requests": (
        "request_id bigint, requested_at timestamp, endpoint string, symbol string, "
        "range_minutes int, search_text string, sort_by string, sort_desc boolean, page_no int"
    ),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table's existing and newly added files. See ``stream_files``."""
    return stream_files(spark, get_table_path(data_dir, name), SCHEMAS[name])


def replay_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Replay a table as a stream whose micro-batches are ordered by ``received_at`` and ``seq``.

    If the stored files are out of order and span more than one batch, a sorted copy is written to
    the shared scratch directory and streamed instead.
    """
    path = get_table_path(data_dir, name)
    schema = SCHEMAS[name]
    files_per_batch = spark.conf.get(FILES_PER_BATCH_SETTING, None)
    if files_per_batch or files.get_size_bytes(spark, path) > _get_max_batch_bytes(
        spark
    ):
        stored_df = (
            spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(path)
        )
        if not _is_in_arrival_order(stored_df):
            path = _write_sorted_copy(stored_df, new_scratch_path(spark, name))
    return stream_files(spark, path, schema)


def _is_in_arrival_order(df: DataFrame) -> bool:
    """Return whether files have distinct modification times and ordered, non-overlapping arrivals."""
    arrival_key = struct(unix_micros("received_at"), "seq")
    modified_ms = unix_millis("_metadata.file_modification_time")
    grouped_by_file = df.groupBy(modified_ms, "_metadata.file_path")
    file_ranges = sorted(
        grouped_by_file.agg(F.min(arrival_key), F.max(arrival_key)).collect()
    )
    return all(
        older[0] < newer[0] and older[3] <= newer[2]
        for older, newer in pairwise(file_ranges)
    )


def _write_sorted_copy(df: DataFrame, path: str) -> str:
    spark = df.sparkSession
    df.repartitionByRange(len(df.inputFiles()), "received_at", "seq").write.parquet(
        path
    )
    for mtime_seconds, name in enumerate(sorted(files.list_directory(spark, path)), 1):
        files.set_modification_time(spark, f"{path}/{name}", mtime_seconds * 1000)
    if not _is_in_arrival_order(spark.read.parquet(path)):
        raise RuntimeError(
            f"the files are not in arrival order, and {path} can't keep an order"
        )
    return path


def _get_max_batch_bytes(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files oldest first, in micro-batches sized to the cluster's parallelism.

    ``files_per_batch``, or else ``spark.tapeline.filesPerBatch``, sets a file limit instead.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    files_per_batch = files_per_batch or spark.conf.get(FILES_PER_BATCH_SETTING, None)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", _get_max_batch_bytes(spark))
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so turn the file path into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
