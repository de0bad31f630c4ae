"""Deduplication and upserts by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, max_by, struct, when


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorting first.

    Uses an aggregate rather than a window, so duplicates are combined map-side before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("winner")
    return df.groupBy(*keys).agg(latest).select(*keys, "winner.*").select(*df.columns)


def upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``existing``. Keys must be unique within each input."""
    return updates.unionByName(
        existing.join(updates.select(*keys), list(keys), "left_anti")
    )


def upsert_with_outcome(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``upsert``, with an ``outcome`` of 'inserted', 'updated' or 'kept' for every row.

    The ``replaced`` struct holds the previous values of an updated row.
    """
    values = struct(*(name for name in updates.columns if name not in keys))
    old, new = col("old"), col("new")
    outcome = (
        when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("updated")
    )
    return (
        existing.select(*keys, values.alias("old"))
        .join(updates.select(*keys, values.alias("new")), list(keys), "full")
        .select(
            *keys,
            coalesce(new, old).alias("current"),
            outcome.alias("outcome"),
            when(new.isNotNull(), old).alias("replaced"),
        )
        .select(*keys, "current.*", "outcome", "replaced")
    )
