"""Skew-aware joins between a large DataFrame and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)

from tapeline.workspace import materialize

BROADCAST_THRESHOLD_CONF = "spark.tapeline.broadcastBytes"
DEFAULT_BROADCAST_THRESHOLD_BYTES = 64 * 2**20
# Keys are counted by hash bucket, which caps the collected counts at this many rows per task.
BUCKETS_PER_TASK = 16
MAX_TASKS = 2**16
ESTIMATED_FIELD_BYTES = 8


class LookupTable:
    """A lookup table that is materialized and sized once, then joined on ``keys``.

    A table within the broadcast threshold is broadcast, so the other side is not shuffled. A larger
    one uses a salted join: a pass over the other side finds skewed keys, meaning those with more
    rows than the average task. Each gets one salt value per task's worth of rows, and only the
    lookup rows for those keys are replicated.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        conf = table.sparkSession.conf
        self.table = materialize(table)
        self.keys = list(keys)
        threshold_bytes = int(
            conf.get(BROADCAST_THRESHOLD_CONF, str(DEFAULT_BROADCAST_THRESHOLD_BYTES))
        )
        self.is_broadcast = _estimate_size_bytes(self.table) <= threshold_bytes

    def join(self, df: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
        """Run an inner, left, semi or anti join, salted on ``spread_by``, which varies within a key."""
        if self.is_broadcast:
            return df.join(broadcast(self.table), self.keys, how)
        if df.isStreaming:
            # A stream can't be counted up front, and the micro-batch size bounds the rows per key.
            return df.join(self.table.hint("merge"), self.keys, how)
        df, table = self._with_salt_counts(df)
        salted_df = df.withColumn("salt", pmod(F.hash(spread_by), col("salt")))
        replicated_table = table.withColumn(
            "salt", explode(sequence(lit(0), col("salt") - 1))
        )
        return salted_df.join(
            replicated_table.hint("merge"), [*self.keys, "salt"], how
        ).drop("salt")

    def narrow(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Semi-join ``df`` to the lookup table and materialize the result."""
        return materialize(self.join(df, spread_by, "left_semi"))

    def _with_salt_counts(self, df: DataFrame) -> list[DataFrame]:
        """Return ``df`` and the lookup table, each with its key's salt count in ``salt``."""
        num_tasks = min(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_TASKS
        )
        # Equal keys only hash to the same value if they have the same type on both sides.
        key_schema = df.select(*self.keys).union(self.table.select(*self.keys)).schema
        key_hash = xxhash64(*(col(key.name).cast(key.dataType) for key in key_schema))
        bucket = pmod(key_hash, lit(BUCKETS_PER_TASK * num_tasks))
        skewed_buckets = broadcast(_find_skewed_buckets(df, bucket, num_tasks))
        return [
            side.join(skewed_buckets, bucket == col("salt_bucket"), "left")
            .withColumn("salt", coalesce("salt", lit(1)))
            .drop("salt_bucket")
            for side in (df, self.table)
        ]


def _find_skewed_buckets(df: DataFrame, bucket: Column, num_tasks: int) -> DataFrame:
    """Return the buckets with more rows than the average task. There are fewer than ``num_tasks``."""
    buckets, counts = (
        column.to_numpy() for column in df.groupBy(bucket).count().toArrow()
    )
    salt_counts = np.ceil(counts / max(counts.sum(), 1) * num_tasks).astype(np.int32)
    skewed_buckets = pa.table(
        {"salt_bucket": buckets[salt_counts > 1], "salt": salt_counts[salt_counts > 1]}
    )
    return df.sparkSession.createDataFrame(skewed_buckets)


def _estimate_size_bytes(table: DataFrame) -> int:
    row_bytes = lit(ESTIMATED_FIELD_BYTES * (len(table.columns) + 1)).cast("long")
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
        elif dtype.startswith(("array", "map", "struct")):
            row_bytes += coalesce(octet_length(to_json(name)), lit(0))
    return table.agg(F.sum(row_bytes)).first()[0] or 0
