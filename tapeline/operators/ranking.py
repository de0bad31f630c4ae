"""Global ranking without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, coalesce, desc, lit

from tapeline.functions.numbers import log_bucket
from tapeline.operators.slices import running_sum, with_running_aggregates

BAND_RESOLUTION = 4
NULLS_LAST_SLICE = 2**62


def with_rank(
    df: DataFrame,
    order_col: str,
    tiebreaker: str,
    descending: bool = True,
    name: str = "rank",
) -> DataFrame:
    """Add a 1-based rank ordered by the double ``order_col``, nulls last, then ``tiebreaker``."""
    bucket = log_bucket(order_col, BAND_RESOLUTION)
    sliced_df = df.withColumn(
        "slice", coalesce(-bucket if descending else bucket, lit(NULLS_LAST_SLICE))
    )
    sort_keys = [desc(order_col) if descending else asc(order_col), tiebreaker]
    increment = lit(1).cast("long")
    return with_running_aggregates(
        sliced_df, [], sort_keys, **{name: running_sum(increment)}
    ).select(*df.columns, name)
