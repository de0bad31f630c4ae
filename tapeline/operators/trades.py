"""Trade-level analytics for each symbol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    lag,
    lead,
    least,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
)

from tapeline.functions.clock import DAY, HOUR, MINUTE, floor_to, to_time
from tapeline.functions.numbers import is_positive, log_bucket, positive_or_zero
from tapeline.operators.asof import asof_join_last_price
from tapeline.operators.lookup import LookupTable
from tapeline.operators.slices import (
    running_max,
    running_sum,
    with_running_aggregates,
    with_time_slices,
)
from tapeline.operators.summaries import (
    build_bucket_series,
    merge_summaries,
    compute_partial_summaries,
)
from tapeline.operators.ticks import filter_finite_ticks, filter_positive_ticks
from tapeline.workspace import materialize

TRADE_ORDER = ("event_ms", "seq")
# Volume histogram buckets are 6% wide. Sorting uses buckets a thousand times narrower.
HISTOGRAM_RESOLUTION = 16
SORTING_RESOLUTION = 16_000


def _slice_trades_by_time(ticks: DataFrame) -> DataFrame:
    trades = filter_positive_ticks(ticks).withColumn(
        "volume", positive_or_zero("volume")
    )
    return with_time_slices(
        trades.select("seq", "symbol", "event_ms", "price", "volume")
    )


def compute_running_vwap(ticks: DataFrame) -> DataFrame:
    """Return each trade with its symbol's cumulative volume and VWAP for the UTC day."""
    running_totals = with_running_aggregates(
        _slice_trades_by_time(ticks).withColumn("day", floor_to("event_ms", DAY)),
        ["symbol", "day"],
        TRADE_ORDER,
        day_volume=running_sum("volume"),
        day_turnover=running_sum(col("price") * col("volume")),
    )
    return running_totals.select(
        "seq",
        "symbol",
        to_time("event_ms").alias("event_time"),
        "price",
        "day_volume",
        try_divide("day_turnover", "day_volume").alias("day_vwap"),
    )


def build_turnover_bars(ticks: DataFrame, bar_turnover: int = 100_000) -> DataFrame:
    """Build one OHLC bar per ``bar_turnover`` of traded value. Trades are never split."""
    turnover = floor(col("price") * col("volume"))
    trades = _slice_trades_by_time(ticks).withColumn("worth", turnover)
    bar_trades = with_running_aggregates(
        trades, ["symbol"], TRADE_ORDER, traded=running_sum("worth")
    ).withColumn("bar_no", expr(f"(traded - worth) div {int(bar_turnover)}"))
    extra_aggs = [F.sum("worth").alias("worth")]
    partials = compute_partial_summaries(
        bar_trades, "symbol", "bar_no", "slice", also=extra_aggs
    )
    return merge_summaries(partials, "bar_no", "symbol", also=extra_aggs).select(
        "symbol",
        "bar_no",
        to_time("first_ms").alias("first_time"),
        to_time("last_ms").alias("last_time"),
        "open",
        "high",
        "low",
        "close",
        col("worth").alias("turnover"),
        "trade_count",
    )


def _filter_drawdown_candidates(trades: DataFrame) -> DataFrame:
    """Return trades from hours that may contain the peak or trough of a symbol's max drawdown.

    Each hourly candle gives a lower and an upper bound on the deepest drawdown in that hour. Hours
    whose upper bound is below the symbol's largest lower bound are pruned, which usually excludes
    almost all trades from the sort.
    """
    symbol_window = Window.partitionBy("symbol")
    prior_hours = symbol_window.orderBy("bucket_ms").rowsBetween(
        Window.unboundedPreceding, -1
    )
    peak = F.max(struct("high", (-col("bucket_ms")).alias("earliness"))).over(
        prior_hours
    )
    low = col("low")
    known_ratio = least(low / greatest("peak.high", "open"), col("close") / col("high"))
    candidate_hours = (
        build_bucket_series(trades, HOUR)
        .withColumn("peak", peak)
        .withColumn("proven", F.min(known_ratio).over(symbol_window))
        .filter(low / greatest("peak.high", "high") <= col("proven"))
        .select(
            "symbol", explode(array("bucket_ms", -col("peak.earliness"))).alias("hour")
        )
    )
    with_hour = trades.withColumn("hour", floor_to("event_ms", HOUR))
    return LookupTable(candidate_hours, candidate_hours.columns).narrow(
        with_hour, spread_by="seq"
    )


def max_drawdown(ticks: DataFrame) -> DataFrame:
    """Return each symbol's maximum peak-to-trough drawdown, breaking ties by earliest trough."""
    trades = _filter_drawdown_candidates(
        filter_positive_ticks(ticks).drop("received_at")
    )
    running_peaks = with_running_aggregates(
        with_time_slices(trades),
        ["symbol"],
        TRADE_ORDER,
        peak_price=running_max("price"),
    )
    trough = struct(
        (col("price") / col("peak_price")).alias("ratio"), *TRADE_ORDER, "price"
    )
    drawdowns = running_peaks.groupBy("peak_price", "symbol").agg(
        F.min(trough).alias("trough"), F.min("event_ms").alias("peak_ms")
    )
    peak_price = col("worst.peak_price")
    trough_price = col("worst.trough.price")
    return (
        drawdowns.groupBy("symbol")
        .agg(F.min(struct("trough", "peak_price", "peak_ms")).alias("worst"))
        .select(
            "symbol",
            ((peak_price - trough_price) / peak_price * 100).alias("drawdown_pct"),
            to_time("worst.peak_ms").alias("peak_time"),
            peak_price.alias("peak_price"),
            to_time("worst.trough.event_ms").alias("trough_time"),
            trough_price.alias("trough_price"),
        )
    )


def _filter_largest_trades(trades: DataFrame, top_one_in: int) -> DataFrame:
    """Return trades at or above their symbol's k-th largest volume, added as ``threshold``.

    Here k is the symbol's trade count divided by ``top_one_in``, rounded up. A histogram locates
    the bucket containing the threshold, so only volumes in or above that bucket are sorted.
    """
    symbol_window = Window.partitionBy("symbol")
    cutoffs = (
        trades.groupBy(
            "symbol", log_bucket("volume", HISTOGRAM_RESOLUTION).alias("band")
        )
        .agg(count("*").alias("count"), F.min("volume").alias("smallest"))
        .withColumn("wanted", ceil(F.sum("count").over(symbol_window) / top_one_in))
        .withColumn("reached", F.sum("count").over(symbol_window.orderBy(desc("band"))))
        .filter(col("reached") >= col("wanted"))
        .groupBy("symbol", "wanted")
        .agg(F.max("smallest").alias("cutoff"))
    )
    joined = LookupTable(cutoffs, ["symbol"]).join(trades, spread_by="seq")
    candidates = materialize(joined.filter(col("volume") >= col("cutoff")))
    volume_counts = candidates.groupBy("symbol", "wanted", "volume").count()
    sliced = volume_counts.withColumn(
        "slice", -log_bucket("volume", SORTING_RESOLUTION)
    )
    thresholds = (
        with_running_aggregates(
            sliced, ["symbol"], [desc("volume")], reached=running_sum("count")
        )
        .filter(col("reached") >= col("wanted"))
        .groupBy("symbol")
        .agg(F.max("volume").alias("threshold"))
    )
    largest = candidates.join(thresholds, "symbol").filter(
        col("volume") >= col("threshold")
    )
    return largest.select(*trades.columns, "threshold")


def whale_trades(
    ticks: DataFrame, top_one_in: int = 1000, horizon_ms: int = MINUTE
) -> DataFrame:
    """Return the top ``1 / top_one_in`` of each symbol's trades by volume, including ties.

    ``price_after`` is the last price in ``(event_ms, event_ms + horizon_ms]``.
    """
    trades = filter_positive_ticks(ticks).select(
        "seq", "symbol", "event_ms", "price", "volume"
    )
    whales = materialize(
        _filter_largest_trades(trades.filter(is_positive("volume")), top_one_in)
    )
    horizon_end = col("event_ms") + horizon_ms
    return asof_join_last_price(
        whales, trades, horizon_end, horizon_ms - 1, row_id="seq"
    ).select(
        "seq",
        "symbol",
        to_time("event_ms").alias("event_time"),
        "price",
        "volume",
        "threshold",
        col("found_price").alias("price_after"),
    )


def _median_of_sorted(values: Column) -> Column:
    size = F.size(values)
    lower = get(values, shiftright(size - 1, 1))
    upper = get(values, shiftright(size, 1))
    return when(lower == upper, lower).otherwise((lower + upper) / 2)


def detect_price_spikes(
    ticks: DataFrame, radius: int = 5, tolerance: float = 0.025
) -> DataFrame:
    """Return ticks whose relative deviation from the local median price exceeds ``tolerance``.

    The median covers the ``radius`` ticks on either side and requires at least ``radius``
    neighbours in total. Most ticks are evaluated within their own time slice. Those near a slice
    boundary use a second window over the boundary rows of all the symbol's slices.
    """
    price = col("price")
    offsets = [offset for offset in range(-radius, radius + 1) if offset]
    slice_window = Window.partitionBy("symbol", "slice").orderBy(*TRADE_ORDER)
    boundary_window = Window.partitionBy("symbol", when(~col("lends"), col("slice")))

    def is_near_boundary(distance: int) -> Column:
        lag_seq = lag("seq", distance)
        lead_seq = lead("seq", distance)
        return (
            lag_seq.over(slice_window).isNull() | lead_seq.over(slice_window).isNull()
        )

    slice_prices = array(*(lag(price, offset).over(slice_window) for offset in offsets))
    boundary_prices = array(
        *(lag(price, n).over(boundary_window.orderBy(*TRADE_ORDER)) for n in offsets)
    )
    price_range = greatest(array_max("inside"), price) - least(
        array_min("inside"), price
    )
    is_candidate = price_range > tolerance * array_min("inside")
    neighbours = when(col("borrows"), boundary_prices).otherwise(col("inside"))
    median = col("local_median")
    return (
        with_time_slices(
            filter_finite_ticks(ticks).select("seq", "symbol", "event_ms", "price")
        )
        .withColumns(
            {
                "inside": slice_prices,
                "borrows": is_near_boundary(radius),
                "lends": is_near_boundary(2 * radius),
            }
        )
        .filter(col("lends") | is_candidate)
        .withColumn("neighbours", sort_array(array_compact(neighbours)))
        .withColumn("local_median", _median_of_sorted(col("neighbours")))
        .filter((F.size("neighbours") >= radius) & (median > 0))
        .filter(F.abs(price - median) > tolerance * median)
        .select(
            "seq",
            "symbol",
            to_time("event_ms").alias("event_time"),
            "price",
            "local_median",
        )
    )
