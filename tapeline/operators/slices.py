"""Skew-resistant window calculations that avoid processing a whole group in one task.

A window partitioned by symbol processes all of a symbol's ticks in a single task, and one symbol
may hold a third of the data. Here a ``slice`` column splits each group into contiguous ranges.
Windows run within slices, and a table with one row per group and slice carries state between them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    last,
    least,
    lit,
    max_by,
    percentile_approx,
    struct,
    when,
)

from tapeline.functions.columns import ColumnOrName
from tapeline.functions.ordering import pack_order_key

MIN_SLICE_ROWS_CONF = "spark.tapeline.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000
SLICES_PER_PARTITION = 4
QUANTILES_PER_SLICE = 100
MAX_EXACT_DOUBLE_INT = 2**53


def get_min_slice_rows(df: DataFrame) -> int:
    """Return the minimum number of rows per slice configured for this session."""
    return int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_CONF, str(DEFAULT_MIN_SLICE_ROWS))
    )


def with_time_slices(
    df: DataFrame, time: str = "event_ms", tie: str = "seq"
) -> DataFrame:
    """Add a ``slice`` column, non-decreasing in (time, tie), that splits the rows roughly evenly.

    Split points are quantiles of the data, so a peak hour or even a single hot millisecond is
    spread over slices in proportion to its row count. They are approximate, which only affects
    balance: they enter the plan as literals, so slicing is deterministic across task retries.
    Computing them takes one pass over the two columns, neither of which may be null, and a second
    pass if there is a hot millisecond.
    """
    min_slice_rows = get_min_slice_rows(df)
    max_slices = SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_fraction = min(1.0, QUANTILES_PER_SLICE / min_slice_rows)
    sample_df = df.select(time, tie).sample(sample_fraction, seed=0)
    probabilities = expr(
        f"array({', '.join(f'{i / max_slices}D' for i in range(max_slices))})"
    )
    sample_count, quantiles = sample_df.agg(
        F.count("*"), percentile_approx(time, probabilities, 10 * max_slices)
    ).first()
    num_slices = min(
        math.ceil(sample_count / sample_fraction / min_slice_rows), max_slices
    )
    if num_slices <= 1:
        return df.withColumn("slice", lit(0))

    split_counts = Counter(
        float(quantiles[i * max_slices // num_slices]) for i in range(1, num_slices)
    )
    # A timestamp shared by several split points gets its own bucket, subdivided by the tie-breaker.
    hot_timestamps = [
        split
        for split, count in split_counts.items()
        if count > 1 and abs(split) < MAX_EXACT_DOUBLE_INT
    ]
    sliced = _bucketize(
        df, time, [*split_counts, *(split + 1 for split in hot_timestamps)], "slice"
    )
    if not hot_timestamps:
        return sliced
    is_hot = col(time).isin(hot_timestamps)
    num_subslices = sum(split_counts[split] for split in hot_timestamps)
    subslice = when(is_hot, col("part")).otherwise(0)
    return (
        _bucketize(
            sliced,
            tie,
            _approx_quantiles(sample_df.filter(is_hot), tie, num_subslices),
            "part",
        )
        .withColumn("slice", col("slice") * num_subslices + subslice)
        .drop("part")
    )


def _approx_quantiles(df: DataFrame, column: str, num_buckets: int) -> list[float]:
    return df.approxQuantile(
        column, [i / num_buckets for i in range(1, num_buckets)], 0.1 / num_buckets
    )


def _bucketize(
    df: DataFrame, input_col: str, split_points: Sequence[float], output_col: str
) -> DataFrame:
    splits = [-math.inf, *sorted(set(split_points)), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=input_col, outputCol="bucket_no"
    ).transform(df)
    return bucketed.select(
        *df.columns, col("bucket_no").cast("long").alias(output_col, metadata={})
    )


class RunningAggregate(NamedTuple):
    """An aggregate over ``value``, with a function that combines two partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Define a running sum that ignores nulls."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add each aggregate, computed over the group's rows up to and including the current row.

    ``sliced`` must have a ``slice`` column that is non-decreasing in ``order_by``, and no null keys.
    """
    slice_keys = [*keys, "slice"]
    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        sliced.groupBy(*slice_keys)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .select(
            *slice_keys,
            *(
                agg.aggregate(name).over(prior_slices_window).alias(f"carried_{name}")
                for name, agg in aggregates.items()
            ),
        )
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_slice_cols = {
        name: agg.aggregate(agg.value).over(running_window)
        for name, agg in aggregates.items()
    }
    combined_cols = {
        name: agg.combine(col(f"carried_{name}"), col(name))
        for name, agg in aggregates.items()
    }
    joined = sliced.withColumns(within_slice_cols).join(carryover, slice_keys, "left")
    return joined.withColumns(combined_cols).drop(
        *(f"carried_{name}" for name in aggregates)
    )


def with_preceding_value(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    time: str = "event_ms",
    tie: str = "seq",
) -> DataFrame:
    """Add the group's latest non-null ``value`` before each row, in (time, tie) order.

    The new columns are ``preceding_value`` and ``preceding_time``, null if there is no such value.
    """
    sliced = with_time_slices(df, time, tie)
    slice_keys = [*keys, "slice"]
    block_keys, order_key = pack_order_key(time, tie)
    order_key_if_present = when(col(value).isNotNull(), order_key)
    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        sliced.withColumn("place", order_key_if_present)
        .groupBy(*slice_keys, *block_keys)
        .agg(
            max_by(time, "place").alias("time"),
            max_by(tie, "place").alias("tie"),
            max_by(value, "place").alias("value"),
        )
        .repartition(*keys)
        .groupBy(*slice_keys)
        .agg(F.max(struct("time", "tie", "value")).alias("latest"))
        .select(*slice_keys, F.max("latest").over(prior_slices_window).alias("carried"))
    )
    prior_rows_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(time, tie)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_slice_cols = {
        "preceding_value": last(value, ignorenulls=True).over(prior_rows_window),
        "preceding_time": F.max(when(col(value).isNotNull(), col(time))).over(
            prior_rows_window
        ),
    }
    return (
        sliced.withColumns(within_slice_cols)
        .join(carryover, slice_keys, "left")
        .select(
            *df.columns,
            coalesce("preceding_value", "carried.value").alias("preceding_value"),
            coalesce("preceding_time", "carried.time").alias("preceding_time"),
        )
    )
