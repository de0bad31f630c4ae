"""Market-wide views: the market summary, breadth, top movers and activity status."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    lit,
    lower,
    row_number,
    sort_array,
    struct,
    when,
)

from tapeline.functions.clock import HOUR, MINUTE, epoch_ms, to_time
from tapeline.functions.numbers import pct_change, pct_change_or_zero, round_to
from tapeline.functions.symbols import display_name, matches_search
from tapeline.operators.candles import METRIC_DECIMALS
from tapeline.operators.prices import (
    MAX_PRICE_AGE_MS,
    HISTORY_WINDOW_MS,
    PRICE_DECIMALS,
)
from tapeline.operators.summaries import build_bucket_series
from tapeline.operators.ticks import (
    filter_finite_ticks,
    filter_positive_ticks,
    filter_traded_within,
)

PAGE_SIZE = 10
# Maps each supported sort option to its market summary column.
SORT_COLUMNS = {"price": "current_price", "change": "price_change_pct"}


def market_summary(
    ticks: DataFrame,
    as_of: datetime,
    lookback_ms: int = HISTORY_WINDOW_MS,
    decimals: int = PRICE_DECIMALS,
) -> DataFrame:
    """Return the price, change and sparkline of each recently traded symbol (``id``).

    The sparkline holds at most one close per minute of the lookback. The change is measured from
    the first of those closes, not from the first trade.
    """
    minute_series = build_bucket_series(
        filter_finite_ticks(filter_traded_within(ticks, as_of, lookback_ms)), MINUTE
    )
    closes = sort_array(collect_list(struct("bucket_ms", "close")))["close"]
    first_close = element_at("sparkline", 1)
    last_close = element_at("sparkline", -1)
    return (
        minute_series.groupBy("symbol")
        .agg(closes.alias("sparkline"))
        .select(
            col("symbol").alias("id"),
            display_name("symbol").alias("name"),
            lower("symbol").alias("symbol"),
            round_to(last_close, decimals).alias("current_price"),
            pct_change_or_zero(first_close, last_close).alias("price_change_pct"),
            "sparkline",
        )
    )


def search_symbols(summary: DataFrame, query: str | None) -> DataFrame:
    """Filter a ``market_summary`` to rows whose symbol or name contains ``query``, ignoring case."""
    return summary.filter(matches_search("id", lower(lit(query or ""))))


def get_summary_page(
    summary: DataFrame,
    search: str | None = None,
    sort_by: str | None = None,
    descending: bool = False,
    page: int = 0,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return a zero-indexed page of a ``market_summary`` sorted by 'price', 'change' or symbol."""
    sort_keys = [asc("id")]
    if sort_by is not None:
        sort_keys.insert(0, (desc if descending else asc)(SORT_COLUMNS[sort_by]))
    sorted_df = search_symbols(summary, search).orderBy(*sort_keys)
    return sorted_df.offset(page * page_size).limit(page_size)


def _breadth_aggregates(change: Column) -> list[Column]:
    return [
        count("*").alias("symbol_count"),
        count_if(change > 0).alias("gainers"),
        count_if(change < 0).alias("losers"),
        coalesce(avg(change), lit(0.0)).alias("avg_change_pct"),
    ]


def market_breadth(summary: DataFrame) -> DataFrame:
    """Aggregate a ``market_summary`` to one row of symbol, gainer and loser counts."""
    return summary.agg(*_breadth_aggregates(col("price_change_pct")))


def _compute_hourly_changes(ticks: DataFrame) -> DataFrame:
    return build_bucket_series(filter_positive_ticks(ticks), HOUR).select(
        to_time("bucket_ms").alias("hour_start"),
        "symbol",
        pct_change("open", "close").alias("change_pct"),
        "close",
    )


def compute_breadth_history(ticks: DataFrame) -> DataFrame:
    """Compute hourly gainer and loser counts and the cumulative advance-decline line."""
    hourly_breadth = (
        _compute_hourly_changes(ticks)
        .groupBy("hour_start")
        .agg(*_breadth_aggregates(col("change_pct")))
    )
    # An unpartitioned window is safe: there is one row per hour, regardless of symbols and trades.
    cumulative_window = Window.orderBy("hour_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    net_advances = col("gainers") - col("losers")
    return hourly_breadth.withColumn(
        "advance_decline", F.sum(net_advances).over(cumulative_window)
    )


def get_top_movers(ticks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top gainers and losers of each hour, breaking ties by symbol."""
    change = col("change_pct")
    rank_window = Window.partitionBy("hour_start", "side").orderBy(
        F.abs(change).desc(), "symbol"
    )
    return (
        _compute_hourly_changes(ticks)
        .withColumn("change_pct", round_to(change, METRIC_DECIMALS))
        .filter(change != 0)
        .withColumn("side", when(change > 0, "gainer").otherwise("loser"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("hour_start", "side", "place", "symbol", "change_pct", "close")
    )


def active_symbols(
    ticks: DataFrame, as_of: datetime, lookback_ms: int = HISTORY_WINDOW_MS
) -> DataFrame:
    """Return the symbols with chart data in the lookback window before ``as_of``."""
    return (
        filter_finite_ticks(filter_traded_within(ticks, as_of, lookback_ms))
        .select("symbol")
        .distinct()
    )


def compute_activity_status(
    ticks: DataFrame, watch_list: DataFrame, as_of: datetime
) -> DataFrame:
    """Classify each traded or watched pair as live, active, stale or silent at ``as_of``."""
    as_of_ms = epoch_ms(as_of)
    traded_pairs = (
        filter_finite_ticks(ticks)
        .filter(col("event_ms") < as_of_ms)
        .groupBy("symbol")
        .agg(count("*").alias("ticks"), F.max("event_ms").alias("last_ms"))
        .select(lower("symbol").alias("pair_name"), "ticks", "last_ms")
    )
    watched_pairs = watch_list.select(
        "pair_name", lit(0).alias("ticks"), lit(True).alias("watched")
    )
    age_ms = as_of_ms - F.max("last_ms")
    status = (
        when(age_ms.isNull(), "silent")
        .when(age_ms <= MAX_PRICE_AGE_MS, "live")
        .when(age_ms <= HISTORY_WINDOW_MS, "active")
        .otherwise("stale")
    )
    return (
        traded_pairs.unionByName(watched_pairs, allowMissingColumns=True)
        .groupBy("pair_name")
        .agg(
            (count("watched") > 0).alias("is_watched"),
            F.sum("ticks").alias("tick_count"),
            to_time(F.max("last_ms")).alias("last_time"),
            status.alias("status"),
        )
    )
