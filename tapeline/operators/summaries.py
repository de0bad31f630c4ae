"""Mergeable trade summaries, used to build candles, statistics and price series.

Ticks are pre-aggregated before the shuffle, so heavily traded symbols do not cause skew.
Summaries of disjoint sets of ticks merge into the summary of their union, which allows rolling
hours up into days and updating a stored candle with a late-arriving batch.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tapeline.functions.clock import floor_to
from tapeline.functions.columns import ColumnOrName
from tapeline.functions.ordering import pack_order_key

# Maximum buckets per (symbol, span) shuffle key in a roll-up: about 45 days of minute buckets.
MAX_SPAN_BUCKETS = 2**16

_FIRST_TICK_EXPR = "min(struct(first_ms, first_seq, open))"
_LAST_TICK_EXPR = "max(struct(last_ms, last_seq, close))"
# Single-pass sum of count * (partial mean - overall mean)^2. Covariances operate on deviations,
# which avoids the precision loss of summing squared prices when the price barely moves.
_BETWEEN_GROUP_SUM_OF_SQUARES = """count(*) * (
    covar_pop(price_sum, price_sum / trade_count)
    - sum(price_sum) / sum(trade_count) * covar_pop(trade_count, price_sum / trade_count))"""

# Maps each measure to (aggregate over ticks, aggregate over summaries). ``price_scatter`` is the
# sum of squared deviations from the mean price.
MEASURES = {
    "first_ms": ("min(event_ms)", f"{_FIRST_TICK_EXPR}.first_ms"),
    "first_seq": ("min_by(seq, place)", f"{_FIRST_TICK_EXPR}.first_seq"),
    "open": ("min_by(price, place)", f"{_FIRST_TICK_EXPR}.open"),
    "last_ms": ("max(event_ms)", f"{_LAST_TICK_EXPR}.last_ms"),
    "last_seq": ("max_by(seq, place)", f"{_LAST_TICK_EXPR}.last_seq"),
    "close": ("max_by(price, place)", f"{_LAST_TICK_EXPR}.close"),
    "close_volume": (
        "max_by(volume, place)",
        "max_by(close_volume, struct(last_ms, last_seq))",
    ),
    "high": ("max(price)", "max(high)"),
    "low": ("min(price)", "min(low)"),
    "volume": ("sum(volume)", "sum(volume)"),
    "turnover": ("sum(price * volume)", "sum(turnover)"),
    "trade_count": ("count(*)", "sum(trade_count)"),
    "price_sum": ("sum(price)", "sum(price_sum)"),
    "price_scatter": (
        "var_pop(price) * count(*)",
        f"sum(price_scatter) + greatest({_BETWEEN_GROUP_SUM_OF_SQUARES}, 0)",
    ),
}


def compute_partial_summaries(
    ticks: DataFrame, *keys: ColumnOrName, also: Sequence[Column] = ()
) -> DataFrame:
    """Compute the ``MEASURES`` and the aggregates in ``also`` by ``keys``; Spark prunes unused ones.

    A group may produce several partial rows, which ``merge_summaries`` combines.
    """
    block_keys, order_key = pack_order_key()
    measures = (
        expr(f"{tick_expr} AS {name}") for name, (tick_expr, _) in MEASURES.items()
    )
    partials = (
        ticks.withColumn("place", order_key)
        .groupBy(*keys, *block_keys)
        .agg(*measures, *also)
    )
    return partials.drop("time_block", "tie_block")


def merge_summaries(
    partials: DataFrame, *keys: ColumnOrName, also: Sequence[Column] = ()
) -> DataFrame:
    """Merge the measures in ``partials`` by ``keys``, adding the aggregates in ``also``."""
    measure_names = [name for name in partials.columns if name in MEASURES]
    measures = (expr(f"{MEASURES[name][1]} AS {name}") for name in measure_names)
    return partials.groupBy(*keys).agg(*measures, *also)


def summarize(ticks: DataFrame, *keys: str) -> DataFrame:
    """Return exactly one summary per distinct value of ``keys``."""
    return merge_summaries(compute_partial_summaries(ticks, *keys), *keys)


def time_bucket(width_ms: int) -> Column:
    """Return the grouping key ``bucket_ms``, the start of the tick's time bucket."""
    return floor_to("event_ms", width_ms).alias("bucket_ms")


def summarize_by_bucket(ticks: DataFrame, width_ms: int) -> DataFrame:
    """Return one summary per symbol and non-empty bucket (``bucket_ms``)."""
    partials = compute_partial_summaries(ticks, "symbol", time_bucket(width_ms))
    return merge_summaries(partials, "symbol", "bucket_ms")


def build_bucket_series(ticks: DataFrame, width_ms: int) -> DataFrame:
    """Like ``summarize_by_bucket``, but partitioned by symbol so windows need no further shuffle.

    Intended for hourly buckets, or minute buckets over a bounded range. For a full history of
    minute buckets, use ``in_stretches``.
    """
    partials = compute_partial_summaries(ticks, "symbol", time_bucket(width_ms))
    return merge_summaries(partials.repartition("symbol"), "symbol", "bucket_ms")


def summarize_by_interval(ticks: DataFrame, intervals: Mapping[str, int]) -> DataFrame:
    """Return one summary per symbol, ``interval`` label and bucket, in one pass over the ticks.

    ``intervals`` maps labels to widths in milliseconds; the result includes both.
    """
    partials = compute_partial_summaries(
        ticks, "symbol", time_bucket(math.gcd(*intervals.values()))
    )
    return roll_up(partials, intervals)


def roll_up(partials: DataFrame, intervals: Mapping[str, int]) -> DataFrame:
    """Roll up partial summaries into the output of ``summarize_by_interval``.

    The input bucket width must divide every interval. The partials are shuffled once, by symbol and
    by a span equal to the least common multiple of the intervals. Each interval reads that shuffle
    in separate tasks, so a task sorts no more rows than it reads. If the span would exceed
    ``MAX_SPAN_BUCKETS``, each interval is shuffled by its own buckets instead.
    """
    span_ms, span_keys = math.lcm(*intervals.values()), []
    if span_ms <= MAX_SPAN_BUCKETS * math.gcd(*intervals.values()):
        span_keys = ["span_ms"]
        partials = partials.withColumn("span_ms", floor_to("bucket_ms", span_ms))
        partials = partials.repartition("symbol", *span_keys)

    def aggregate_interval(label: str, width_ms: int) -> DataFrame:
        rebucketed = partials.withColumn("bucket_ms", floor_to("bucket_ms", width_ms))
        # Add the labels after the merge: literal grouping keys would make Spark sort twice.
        return merge_summaries(rebucketed, "bucket_ms", "symbol", *span_keys).select(
            "bucket_ms",
            "symbol",
            lit(label).alias("interval"),
            lit(width_ms).cast("long").alias("width_ms"),
            *(name for name in partials.columns if name in MEASURES),
        )

    return reduce(
        DataFrame.union,
        (aggregate_interval(*interval) for interval in intervals.items()),
    )
