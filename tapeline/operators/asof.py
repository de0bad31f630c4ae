"""Backward and forward as-of joins that look up a symbol's price at a given time.

Lookup rows are unioned with the ticks, so the cost is a single sort of both. Unlike a range join,
the cost does not grow with the number of ticks near each lookup.

The ``step`` sort key is even for ticks and odd for lookups, so a lookup sorts after the ticks in
the same millisecond. A forward join is a backward join with the time order reversed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    explode,
    lit,
    shiftleft,
    shiftright,
    try_add,
    try_subtract,
    when,
)

from tapeline.operators.lookup import LookupTable
from tapeline.operators.slices import with_preceding_value


def asof_join_last_price(
    df: DataFrame, ticks: DataFrame, at_ms: Column, tolerance_ms: int, row_id: str
) -> DataFrame:
    """Add the symbol's last tick in ``[at_ms - tolerance_ms, at_ms]`` to every row.

    The new columns are ``found_ms`` and ``found_price``, null if there is no such tick.
    ``row_id`` names a unique, non-null integer column. The ticks are read once, and only those
    in a time bucket that overlaps a lookup range are sorted.
    """
    bucket_bits = tolerance_ms.bit_length()
    boundary_buckets = (
        shiftright(bound, bucket_bits) for bound in (at_ms - tolerance_ms, at_ms)
    )
    buckets = df.select(
        "symbol", explode(array(*boundary_buckets)).alias("cell")
    ).distinct()
    quotes = ticks.select(
        "symbol",
        shiftright("event_ms", bucket_bits).alias("cell"),
        shiftleft("event_ms", 1).alias("step"),
        col("seq").alias("turn"),
        col("price").alias("quote"),
    )
    candidate_quotes = LookupTable(buckets, buckets.columns).narrow(
        quotes, spread_by="turn"
    )
    lookups = df.withColumns({"step": shiftleft(at_ms, 1) + 1, "turn": col(row_id)})
    timeline = lookups.unionByName(
        candidate_quotes.drop("cell"), allowMissingColumns=True
    )
    found_ms = shiftright("found_step", 1).alias("found_ms")
    return _resolve_lookups(timeline, tolerance_ms).select(
        *df.columns, found_ms, "found_price"
    )


def with_forward_price(
    ticks: DataFrame, horizon_ms: int, tolerance_ms: int
) -> DataFrame:
    """Add ``found_price``, the symbol's first price at least ``horizon_ms`` after each tick.

    The result is null if there is no price within ``tolerance_ms`` after the horizon.
    """

    def to_reversed_step(time_ms: Column) -> Column:
        return shiftleft(bitwise_not(time_ms), 1)

    target_ms = try_add("event_ms", lit(horizon_ms))
    event_ms = col("event_ms")
    steps = array(
        to_reversed_step(event_ms), to_reversed_step(coalesce(target_ms, event_ms)) + 1
    )
    timeline = ticks.withColumn("step", explode(steps)).withColumns(
        {"turn": bitwise_not("seq"), "quote": when(~_is_lookup_row(), col("price"))}
    )
    found_price = when(target_ms.isNotNull(), col("found_price")).alias("found_price")
    return _resolve_lookups(timeline, tolerance_ms).select(*ticks.columns, found_price)


def _is_lookup_row() -> Column:
    return col("step").bitwiseAND(1) == 1


def _resolve_lookups(timeline: DataFrame, tolerance_ms: int) -> DataFrame:
    within_tolerance = try_subtract("step", "preceding_time") <= 2 * tolerance_ms + 1
    return (
        with_preceding_value(timeline, ["symbol"], "quote", time="step", tie="turn")
        .filter(_is_lookup_row())
        .withColumn("found_step", when(within_tolerance, col("preceding_time")))
        .withColumn("found_price", when(within_tolerance, col("preceding_value")))
    )
