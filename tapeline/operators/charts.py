"""Series and statistics for a symbol's detail chart, computed for all symbols at once."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tapeline.functions.clock import (
    HOUR,
    MINUTE,
    epoch_ms,
    floor_to,
    timestamp_literal,
    to_time,
)
from tapeline.functions.numbers import direction, pct_change, round_to
from tapeline.operators.points import downsample, to_points
from tapeline.operators.prices import (
    MAX_PRICE_AGE_MS,
    PRICE_DECIMALS,
    replay_live_feed,
    price_history,
)
from tapeline.operators.stretches import along_stretch, in_stretches, own_rows
from tapeline.operators.ticks import filter_traded_within

# Chart limits: buffer size, selectable ranges, and points shown before the scrub position.
BUFFER_POINTS = 2000
RANGE_MINUTES = (15, 30, 60, 120, 240)
DEFAULT_RANGE_MINUTES = 60
SCRUB_PRECEDING_POINTS = 300


def index_series(series: DataFrame, order_by: str = "point_time") -> DataFrame:
    """Add a zero-based ``point_index`` per symbol. Downsample raw ticks before calling this."""
    row_number = F.row_number().over(Window.partitionBy("symbol").orderBy(order_by))
    return series.withColumn("point_index", row_number.cast("long") - 1)


def tail_series(indexed_series: DataFrame, size: int) -> DataFrame:
    """Return each symbol's last ``size`` points, preserving their ``point_index``."""
    reverse_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(desc("point_index"))
    )
    last_points = indexed_series.withColumn("from_end", reverse_rank).filter(
        col("from_end") <= size
    )
    return last_points.drop("from_end")


def get_view_at_index(
    indexed_series: DataFrame, index: int, preceding: int = SCRUB_PRECEDING_POINTS
) -> DataFrame:
    """Return the points that each symbol's chart shows when it is scrubbed to ``index``."""
    return indexed_series.filter(col("point_index").between(index - preceding, index))


def merge_history_live(history: DataFrame, live: DataFrame) -> DataFrame:
    """Append later ``replay_live_feed`` points to a ``price_history`` and index them in order.

    Live points are dropped for symbols without history.
    """
    live_points = live.join(history, "symbol", "left_semi").withColumn(
        "origin", lit("live")
    )
    history_points = history.withColumns(
        {"origin": lit("history"), "poll_time": col("point_time")}
    )
    points = index_series(
        live_points.unionByName(history_points.select(*live_points.columns)),
        "poll_time",
    )
    return points.select("symbol", "point_index", "origin", "point_time", "real_price")


def chart_buffer(
    ticks: DataFrame, opened_at: datetime, as_of: datetime, size: int = BUFFER_POINTS
) -> DataFrame:
    """Return the last ``size`` points buffered at ``as_of`` by a chart opened at ``opened_at``.

    A symbol has at most one point per poll, regardless of how often it trades.
    """
    opened_ms = epoch_ms(opened_at)
    recent_ticks = filter_traded_within(
        ticks, as_of, epoch_ms(as_of) - opened_ms + MAX_PRICE_AGE_MS
    )
    live = replay_live_feed(recent_ticks, origin_ms=opened_ms).filter(
        (col("poll_time") > timestamp_literal(opened_at))
        & (col("poll_time") <= timestamp_literal(as_of))
    )
    return tail_series(merge_history_live(price_history(ticks, opened_at), live), size)


def range_stats(
    ticks: DataFrame,
    as_of: datetime,
    ranges: Sequence[int] = RANGE_MINUTES,
    decimals: int = PRICE_DECIMALS,
) -> DataFrame:
    """Compute current price, high, low and change from the displayed minute prices of each range.

    A displayed price of zero is excluded from the high and low, and is not a valid baseline for
    the change.
    """
    range_points = (
        to_points(filter_traded_within(ticks, as_of, max(ranges) * MINUTE))
        .withColumn("range_minutes", explode(lit(list(ranges))))
        .filter(
            col("event_ms")
            >= epoch_ms(as_of) - col("range_minutes").cast("long") * MINUTE
        )
    )
    displayed_points = downsample(range_points, by=["range_minutes"]).withColumn(
        "price", round_to("mean_price", decimals)
    )
    first_price = min_by("price", "bucket_ms")
    last_price = max_by("price", "bucket_ms")
    non_zero_price = when(col("price") != 0, col("price"))
    return (
        displayed_points.groupBy("symbol", "range_minutes")
        .agg(
            count("*").alias("point_count"),
            last_price.alias("current_price"),
            F.max(non_zero_price).alias("high"),
            F.min(non_zero_price).alias("low"),
            when(count("*") > 1, pct_change(first_price, last_price))
            .otherwise(0.0)
            .alias("change_pct"),
        )
        .withColumn("direction", direction("change_pct"))
    )


def scrub_windows(
    ticks: DataFrame, preceding: int = SCRUB_PRECEDING_POINTS
) -> DataFrame:
    """Compute the size and bounds of ``get_view_at_index`` at every point of each minute series.

    Spark recomputes a sliding window frame for each row. Square-root decomposition splits a view
    of n points into short blocks, reducing the work per row from n steps to about 2 * sqrt(n).
    """
    series_window = along_stretch()
    block_size = math.isqrt(preceding + 1)
    block_window = series_window.rowsBetween(1 - block_size, 0)
    max_offset = preceding + 1 - block_size

    def get_block_values(name: str) -> list[Column]:
        offsets = [*range(block_size, max_offset, block_size), max_offset]
        return [
            col(name),
            *(lag(name, offset).over(series_window) for offset in offsets),
        ]

    series = downsample(to_points(ticks)).select("symbol", "bucket_ms", "mean_price")
    point_time = to_time(col("bucket_ms") + MINUTE)
    price = col("mean_price")
    view_start = coalesce(
        lag(point_time, preceding).over(series_window),
        first(point_time).over(series_window),
    )
    view_columns = {
        "point_index": col("position"),
        "point_time": point_time,
        "price": price,
        "view_count": least("position", lit(preceding)) + 1,
        "view_start": view_start,
        "view_high": greatest(*get_block_values("run_high")),
        "view_low": least(*get_block_values("run_low")),
    }
    block_extremes = {
        "run_high": F.max(price).over(block_window),
        "run_low": F.min(price).over(block_window),
    }
    views = (
        in_stretches(series, preceding)
        .withColumns(block_extremes)
        .withColumns(view_columns)
    )
    return own_rows(views).select("symbol", *view_columns)


def downsample_min_max(ticks: DataFrame, max_points: int = BUFFER_POINTS) -> DataFrame:
    """Downsample to at most ``max_points`` original points per symbol, keeping peaks and troughs.

    Each series is split into equal-count buckets that keep their first, last, lowest and highest
    points. Row numbers are assigned within hourly partitions, which are bounded at one point per
    millisecond.
    """
    num_buckets = max_points // 4
    points = to_points(ticks).withColumn("hour", floor_to("event_ms", HOUR))
    symbol_window = Window.partitionBy("symbol").orderBy("hour")
    unbounded_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hourly_offsets = (
        points.groupBy("hour", "symbol")
        .agg(count("price").alias("size"))
        .select(
            "hour",
            "symbol",
            (F.sum("size").over(symbol_window) - col("size")).alias("earlier"),
            F.sum("size").over(unbounded_window).alias("total"),
        )
    )
    index_in_hour = (
        F.row_number().over(Window.partitionBy("hour", "symbol").orderBy("event_ms"))
        - 1
    )
    point = struct("event_ms", "price")
    selected_points = array(
        F.min(point),
        F.max(point),
        min_by(point, struct("price", "event_ms")),
        min_by(point, struct(-col("price"), "event_ms")),
    )
    return (
        points.withColumn("in_hour", index_in_hour)
        .join(hourly_offsets, ["hour", "symbol"], "left")
        .withColumn(
            "slice_no", expr(f"int((earlier + in_hour) * {num_buckets} div total)")
        )
        .groupBy("slice_no", "symbol")
        .agg(array_distinct(selected_points).alias("kept"))
        .select("symbol", "slice_no", inline("kept"))
        .select("symbol", to_time("event_ms").alias("event_time"), "slice_no", "price")
    )
