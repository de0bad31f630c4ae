"""Build a sorted index of web archive captures with an external merge sort.

Each task sorts its input into runs of bounded size. All runs are range-partitioned on the same
sampled boundary keys, and the runs in each partition are merged with a loser tree (Knuth, "The Art
of Computer Programming", volume 3, 5.4.1). Boundaries use the full sort key, so the captures of a
heavily crawled URL are spread across many partitions. One summary row per partition then provides
the offsets that turn local row numbers into global ones.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    count,
    lag,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tapeline.llm.arrays import ragged_indices, run_start_mask
from tapeline.llm.documents import cast_to_schema, nest_columns, uniform, unnest_columns
from tapeline.operators.lookup import LookupTable
from tapeline.workspace import materialize

ROWS_PER_MERGE = 20_000
MAX_MERGES = 50_000
SAMPLES_PER_MERGE = 20
URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """A key under which a site's captures sort together: ``org,example)/path?a=1&b=2``.

    Case, scheme, user, ``www``, default ports, a last slash, the order of the query and the
    fragment make no difference.
    """
    lowercase_url = lower(trim(coalesce(url, lit(""))))
    host, port, path, query = (
        regexp_extract(lowercase_url, URL_PATTERN, group) for group in range(1, 5)
    )
    host_labels = reverse(split(regexp_replace(host, r"^www\d*\.", ""), r"\."))
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat(
        array_join(host_labels, ","),
        when(port.isin(":80", ":443"), "").otherwise(port),
        lit(")/"),
        btrim(path, lit("/")),
        when(query == "", "").otherwise(concat(lit("?"), sorted_query)),
    )


def merge_sorted(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs with a loser tree. Items must not be None, and ties go to the earlier run.

    Each internal node stores the run that lost the comparison there, so advancing the winning run
    only repeats the comparisons on its path to the root.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(run_a: int, run_b: int) -> bool:
        if heads[run_a] is None or heads[run_b] is None:
            return heads[run_b] is None
        return (heads[run_a], run_a) < (heads[run_b], run_b)

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in reversed(range(1, num_runs)):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1] if num_runs else None
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def build_capture_index(
    captures: DataFrame, merge_rows: int = ROWS_PER_MERGE
) -> DataFrame:
    """Add ``url_key`` and row numbers ordered by that key, ``fetched_at`` and ``page_id``.

    ``index_position`` is the 0-based position in the whole index, and ``capture_no`` is the 1-based
    row number within each URL key. Each merge partition holds about ``merge_rows`` captures. The
    input is scanned three times, so materialize it first if it is expensive to compute.

    A null URL gets the same key as an empty one, and null timestamps and ids sort last. Ties get
    consecutive numbers. Empty input returns an empty result. Input columns are preserved unless
    an output column has the same name.
    """
    null_sentinel = lit(np.iinfo(np.int64).max)
    sort_key = struct(
        url_key(col("url")).alias("url"),
        coalesce(unix_micros("fetched_at"), null_sentinel).alias("time"),
        coalesce(col("page_id").cast("long"), null_sentinel).alias("page"),
    )
    keyed_df = nest_columns(captures, key=sort_key)
    boundaries = _sample_range_boundaries(keyed_df, merge_rows)

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sort_indices = zip(*sorted(_enumerate_keys(batch["key"])))
            partition_ids = np.array([bisect_right(boundaries, key) for key in keys])
            starts = np.flatnonzero(run_start_mask(partition_ids))
            sorted_rows = batch.take(list(sort_indices)).to_struct_array()
            runs = pa.ListArray.from_arrays(
                np.append(starts, len(sorted_rows)), sorted_rows
            )
            yield pa.record_batch([partition_ids[starts], runs], ["merge", "run"])

    index_fields = [
        StructField(name, LongType()) for name in ("merge", "in_merge", "in_history")
    ]
    run_field = StructField("run", ArrayType(keyed_df.schema))
    grouped_runs = keyed_df.mapInArrow(
        build_sorted_runs, StructType([index_fields[0], run_field])
    ).groupBy("merge")
    schema = StructType([*keyed_df.schema, *index_fields])
    merged_df = materialize(
        grouped_runs.applyInArrow(
            lambda table: cast_to_schema(_merge_partition(table), schema), schema
        )
    )
    capture_offset = when(
        col("key.url") == col("open_url"), col("open_captures")
    ).otherwise(0)
    return unnest_columns(
        LookupTable(_compute_carryover(merged_df), ["merge"]).join(
            merged_df, "in_merge"
        ),
        url_key=col("key.url"),
        index_position=col("before") + col("in_merge"),
        capture_no=capture_offset + col("in_history") + 1,
    )


def _sample_range_boundaries(keyed_df: DataFrame, merge_rows: int) -> list[tuple]:
    """Pick range partition boundaries from a bounded sample. They only affect load balance."""
    row_count = keyed_df.count()
    sample_size = min(-(-row_count // merge_rows), MAX_MERGES) * SAMPLES_PER_MERGE
    if sample_size <= SAMPLES_PER_MERGE:
        return []
    sample_df = (
        keyed_df.select("key")
        .filter(uniform("key") * row_count < sample_size)
        .distinct()
    )
    keys = sorted(tuple(row.key) for row in sample_df.take(2 * sample_size))
    return keys[SAMPLES_PER_MERGE::SAMPLES_PER_MERGE]


def _enumerate_keys(keys: pa.StructArray) -> list[tuple[tuple, int]]:
    return list(
        zip(zip(*(field.to_pylist() for field in keys.flatten())), range(len(keys)))
    )


def _merge_partition(partition: pa.Table) -> pa.Table:
    runs = partition["run"].combine_chunks()
    captures = pa.Table.from_struct_array(runs.values)
    keys = _enumerate_keys(runs.values.field("key"))
    offsets = runs.offsets.to_pylist()
    merged = list(
        merge_sorted([keys[start:end] for start, end in zip(offsets, offsets[1:])])
    )
    url_starts = np.flatnonzero(
        run_start_mask(np.array([key[0] for key, _ in merged], object))
    )
    return (
        captures.take([row_index for _, row_index in merged])
        .append_column("merge", pa.repeat(partition["merge"][0], len(merged)))
        .append_column("in_merge", pa.array(np.arange(len(merged))))
        .append_column(
            "in_history",
            pa.array(ragged_indices(np.diff(url_starts, append=len(merged)))[1]),
        )
    )


def _compute_carryover(merged_df: DataFrame) -> DataFrame:
    """Compute the row number offsets for each merge partition.

    ``before`` counts the captures in all earlier partitions. ``open_url`` is the last URL key of
    the previous partition, and ``open_captures`` is that key's capture count up to that point.
    """
    last_capture = F.max(struct("key.url", "in_history")).alias("last")
    partition_stats = merged_df.groupBy("merge").agg(
        count("*").alias("captures"), last_capture
    )
    url_window = Window.partitionBy("last.url").orderBy("merge")
    running_count = F.sum(col("last.in_history") + 1).over(url_window)
    global_window = Window.orderBy("merge")
    return partition_stats.withColumn("so_far", running_count).select(
        "merge",
        (F.sum("captures").over(global_window) - col("captures")).alias("before"),
        lag("last.url").over(global_window).alias("open_url"),
        lag("so_far").over(global_window).alias("open_captures"),
    )
