"""Dashboard query plans: market summary, price charts and live prices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators import charts, market, points, prices, requests
from tapeline.plans.defaults import AS_OF, CHART_OPENED_AT
from tapeline.plans.places import read_ticks
from tapeline.sources.tables import read_table


def market_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the price, change and sparkline of each symbol traded in the last two hours."""
    return market.market_summary(read_ticks(spark, data_dir), as_of)


def market_breadth(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the symbol, gainer and loser counts and the mean price change across symbols."""
    return market.market_breadth(market_summary(spark, data_dir, as_of))


def market_board_pages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Filter, sort and paginate the market summary for each summary request."""
    view_requests = read_table(spark, data_dir, "view_requests")
    return requests.serve_summary_requests(
        view_requests, market_summary(spark, data_dir, as_of)
    )


def active_symbols(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the symbols with a price in the last two hours, for listing on the chart page."""
    return market.active_symbols(read_ticks(spark, data_dir), as_of)


def symbol_activity_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify each pair as live, active, stale or silent (watched but never traded)."""
    watch_list = read_table(spark, data_dir, "watch_list")
    return market.compute_activity_status(
        read_ticks(spark, data_dir), watch_list, as_of
    )


def price_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    symbol: str | None = None,
    model: prices.PriceModel = prices.unchanged_price,
) -> DataFrame:
    """Return two hours of per-minute mean prices with predictions, for one or all symbols."""
    return prices.price_history(read_ticks(spark, data_dir), as_of, symbol, model)


def latest_prices(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    symbol: str | None = None,
    model: prices.PriceModel = prices.unchanged_price,
    max_age_ms: int = prices.MAX_PRICE_AGE_MS,
) -> DataFrame:
    """Return the latest price and a prediction for each symbol, excluding stale prices."""
    return prices.latest_prices(
        read_ticks(spark, data_dir), as_of, symbol, model, max_age_ms
    )


def live_price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the live feed over all history, sampling non-stale prices every two seconds."""
    return prices.replay_live_feed(read_ticks(spark, data_dir))


def minute_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last and mean price per symbol and minute."""
    return points.minute_prices(read_ticks(spark, data_dir))


def live_request_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price for each live-price request as of its request time."""
    view_requests = read_table(spark, data_dir, "view_requests")
    return requests.serve_live_requests(view_requests, read_ticks(spark, data_dir))


def history_request_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high, low, first and last price in each history request's time range."""
    view_requests = read_table(spark, data_dir, "view_requests")
    return requests.serve_history_requests(view_requests, read_ticks(spark, data_dir))


def chart_history_with_live(
    spark: SparkSession,
    data_dir: str,
    opened_at: datetime = CHART_OPENED_AT,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the last 2,000 chart points per symbol: minute history followed by live points."""
    return charts.chart_buffer(read_ticks(spark, data_dir), opened_at, as_of)


def chart_range_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the current price, high, low and change per symbol and selectable time range."""
    return charts.range_stats(read_ticks(spark, data_dir), as_of)


def chart_scrub_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time span and price range of the visible window at each chart scroll position."""
    return charts.scrub_windows(read_ticks(spark, data_dir))


def chart_extremes_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each symbol's full price series to at most 2,000 points, preserving extrema."""
    return charts.downsample_min_max(read_ticks(spark, data_dir))
