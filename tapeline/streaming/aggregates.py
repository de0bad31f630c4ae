"""Aggregate tables maintained incrementally by streaming jobs.

Most of these jobs accept arbitrarily late ticks. Spark's state store could then never evict state,
so the output table holds it instead: each micro-batch is pre-aggregated and appended, and
``current`` merges the partial aggregates by key. Only jobs with bounded state use the state store.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    try_divide,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tapeline.functions.clock import HOUR, MINUTE, floor_to, to_date, to_time
from tapeline.functions.numbers import clamp, pct_change_or_zero, positive_or_zero
from tapeline.operators.candles import STORED_INTERVALS
from tapeline.operators.lookup import LookupTable
from tapeline.operators.merge import get_latest_by_key
from tapeline.operators.messages import parse_ticks
from tapeline.operators.periods import merge_periods, build_partial_periods
from tapeline.operators.points import minute_prices
from tapeline.operators.summaries import (
    time_bucket,
    summarize_by_interval,
    merge_summaries,
    compute_partial_summaries,
)
from tapeline.operators.ticks import (
    filter_finite_ticks,
    drop_future_dated_ticks,
    filter_timestamped_ticks,
)
from tapeline.sources.batched import BatchedTable
from tapeline.sources.parquet import ParquetTable
from tapeline.sources.specs import OPEN_CLOSE_COLUMNS, PARTIAL_CANDLE_COLUMNS, TableSpec
from tapeline.sources.timeseries import PointStore
from tapeline.streaming.run import Sink, StreamRun
from tapeline.workspace import cached

MAX_CLOCK_SKEW_MS = MINUTE

LIVE_CANDLES = TableSpec(
    "live_candles",
    f"symbol string, interval string, width_ms bigint, bucket_ms bigint, {PARTIAL_CANDLE_COLUMNS}, "
    "turnover double, price_sum double, price_scatter double",
    keys=("symbol", "interval", "width_ms", "bucket_ms"),
    dated_by="bucket_ms",
    batched=True,
    fold=lambda partials: merge_summaries(partials, *LIVE_CANDLES.keys),
)
SLIDING_WINDOWS = TableSpec(
    "sliding_windows",
    f"symbol string, window_end timestamp, {OPEN_CLOSE_COLUMNS}, trade_count bigint",
    keys=("symbol", "window_end"),
    dated_by="window_end",
    batched=True,
    fold=lambda partials: merge_summaries(partials, *SLIDING_WINDOWS.keys),
)
PERIOD_SEGMENTS = TableSpec(
    "period_pieces",
    "symbol string, first_ms bigint, last_ms bigint, tick_count bigint, high double, low double",
    keys=("symbol", "first_ms"),
    dated_by="first_ms",
    batched=True,
    fold=lambda segments: merge_periods(
        segments.withColumn("event_date", to_date("first_ms")), ["symbol", "event_date"]
    ),
)
MINUTE_PRICES = TableSpec(
    "minute_prices",
    "symbol string, minute_start timestamp, last_price double, mean_price double, "
    "point_count bigint",
    keys=("symbol", "minute_start"),
    dated_by="minute_start",
    batched=True,
    fold=lambda versions: get_latest_by_key(versions, MINUTE_PRICES.keys, ["batch_id"]),
)
LATEST_PRICES = TableSpec(
    "latest_prices",
    "symbol string, event_time timestamp, price double, seq bigint",
    ("symbol",),
)
CLOSED_WINDOWS = TableSpec(
    "closed_windows",
    "symbol string, window_start timestamp, window_end timestamp, trade_count bigint, "
    "min_price double, max_price double, vwap double",
    keys=("symbol", "window_start"),
    batched=True,
)


def start_candles(
    ticks: DataFrame,
    table: BatchedTable,
    run: StreamRun,
    intervals: Mapping[str, int] = STORED_INTERVALS,
) -> StreamingQuery:
    """Maintain a ``LIVE_CANDLES`` table that matches a batch run over all ticks received so far.

    Pass its ``current`` rows to ``to_candles`` or ``to_stats``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        return {
            "updates": table.append_batch(
                summarize_by_interval(batch_df, intervals), batch_id
            )
        }

    return run.for_each_batch("candles", filter_timestamped_ticks(ticks), process_batch)


def start_sliding_change(
    ticks: DataFrame,
    table: BatchedTable,
    run: StreamRun,
    window_ms: int = 2 * HOUR,
    slide_ms: int = 10 * MINUTE,
) -> StreamingQuery:
    """Maintain a ``SLIDING_WINDOWS`` table, the input to ``compute_sliding_changes``.

    Ticks are pre-aggregated per slide interval, so only the summaries are exploded into windows.
    """
    if window_ms % slide_ms:
        raise ValueError("the window length must be a multiple of its step")

    def process_batch(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        start = col("bucket_ms")
        window_ends = sequence(
            start + slide_ms, start + window_ms, lit(slide_ms).cast("long")
        )
        partials = (
            compute_partial_summaries(batch_df, "symbol", time_bucket(slide_ms))
            .withColumn("end_ms", explode(window_ends))
            .withColumn("window_end", to_time("end_ms"))
        )
        return {"updates": table.append_batch(SLIDING_WINDOWS.fold(partials), batch_id)}

    return run.for_each_batch(
        "sliding change", filter_finite_ticks(ticks), process_batch
    )


def compute_sliding_changes(windows: DataFrame) -> DataFrame:
    """Compute the percentage price change for each row of a ``SLIDING_WINDOWS`` table."""
    return windows.select(
        "symbol",
        "window_end",
        col("open").alias("first_price"),
        col("close").alias("last_price"),
        pct_change_or_zero("open", "close").alias("change_pct"),
        "trade_count",
    )


def start_live_periods(
    ticks: DataFrame, table: BatchedTable, run: StreamRun
) -> StreamingQuery:
    """Maintain a ``PERIOD_SEGMENTS`` table, the input to ``merge_daily_periods``.

    A late tick can extend a period or merge two; the merged segment replaces the originals.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        return {
            "updates": table.append_batch(
                PERIOD_SEGMENTS.fold(build_partial_periods(batch_df)), batch_id
            )
        }

    return run.for_each_batch("live periods", filter_finite_ticks(ticks), process_batch)


def start_minute_prices(
    ticks: DataFrame, point_store: PointStore, table: BatchedTable, run: StreamRun
) -> StreamingQuery:
    """Write ticks to ``point_store`` and keep a ``MINUTE_PRICES`` table in sync with it.

    A tick can overwrite a point that was already aggregated, so each affected minute is recomputed
    from all its points rather than updated incrementally.
    """
    minute = floor_to("event_ms", MINUTE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        with cached(batch_df):
            affected_points = batch_df
            if point_store.table.exists():
                stored_points = point_store.table.read_around(batch_df)
                keys = batch_df.select("symbol", minute.alias("minute")).distinct()
                matched_points = LookupTable(keys, keys.columns).join(
                    stored_points.withColumn("minute", minute), "seq", "left_semi"
                )
                affected_points = batch_df.unionByName(
                    matched_points.select(*batch_df.columns)
                )
            minute_count = table.append_batch(minute_prices(affected_points), batch_id)
            return {
                "minutes": minute_count,
                "points": point_store.append_batch(batch_df, batch_id),
            }

    return run.for_each_batch(
        "minute prices", filter_finite_ticks(ticks).drop("received_at"), process_batch
    )


def start_latest_prices(
    records: DataFrame,
    table: ParquetTable,
    run: StreamRun,
    max_clock_skew_ms: int | None = None,
) -> StreamingQuery:
    """Upsert each symbol's latest price into a ``LATEST_PRICES`` table. State is a row per symbol.

    A future-dated tick remains the latest until event time passes it. If ``max_clock_skew_ms`` is
    set, ticks whose event time exceeds their arrival time by more than that are dropped.
    """
    ticks = filter_finite_ticks(parse_ticks(records))
    if max_clock_skew_ms is not None:
        ticks = drop_future_dated_ticks(ticks, max_clock_skew_ms)
    latest_prices = (
        ticks.groupBy("symbol")
        .agg(F.max(struct("event_ms", "seq", "price")).alias("tick"))
        .select(
            "symbol",
            to_time("tick.event_ms").alias("event_time"),
            "tick.price",
            "tick.seq",
        )
    )
    return run.for_each_batch(
        "latest prices",
        latest_prices,
        lambda batch_df, _: {"symbols": table.upsert(batch_df)},
        "update",
    )


def start_closed_windows(
    ticks: DataFrame,
    sink: Sink,
    run: StreamRun,
    window_duration: str = "1 hour",
    watermark_delay: str = "10 minutes",
    max_clock_skew_ms: int = MAX_CLOCK_SKEW_MS,
) -> StreamingQuery:
    """Append each tumbling window's statistics once, after the watermark passes the window end.

    Ticks whose event time exceeds their arrival time by more than ``max_clock_skew_ms`` are
    dropped, since they would advance the watermark and close windows prematurely.
    """
    weight = positive_or_zero("volume")
    windows = (
        drop_future_dated_ticks(filter_finite_ticks(ticks), max_clock_skew_ms)
        .withColumn("event_time", to_time("event_ms"))
        .withWatermark("event_time", watermark_delay)
        .groupBy("symbol", window("event_time", window_duration))
        .agg(
            count("*").alias("trade_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            try_divide(F.sum(col("price") * weight), F.sum(weight)).alias("vwap"),
        )
        .withColumns(
            {
                "window_start": col("window.start"),
                "window_end": col("window.end"),
                "vwap": clamp("vwap", col("min_price"), col("max_price")),
            }
        )
    )
    return run.append_to("closed windows", windows.drop("window"), sink)
