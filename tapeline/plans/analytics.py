"""Market analytics over the full tick history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators import correlation, distributions, indicators, market, trades
from tapeline.plans.places import create_table, read_ticks
from tapeline.sources.specs import PRICE_SKETCHES
from tapeline.sources.tables import read_table


def rolling_24h_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's trailing 24-hour change, high, low and volume per traded hour."""
    return indicators.compute_rolling_ticker(read_ticks(spark, data_dir))


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands (20 periods, two standard deviations) over one-minute closes."""
    return indicators.moving_average_bands(read_ticks(spark, data_dir))


def ema_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-period exponential moving averages of one-minute closes."""
    return indicators.compute_ema_trend(read_ticks(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized and downside volatility from five-minute returns."""
    return indicators.compute_realized_volatility(read_ticks(spark, data_dir))


def market_breadth_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly gainer and loser counts and the advance-decline line."""
    return market.compute_breadth_history(read_ticks(spark, data_dir))


def hourly_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each hour."""
    return market.get_top_movers(read_ticks(spark, data_dir))


def running_daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its symbol's running VWAP for the day."""
    return trades.compute_running_vwap(read_ticks(spark, data_dir))


def turnover_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLC bars bucketed by traded value instead of time."""
    return trades.build_turnover_bars(read_ticks(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's maximum peak-to-trough drawdown."""
    return trades.max_drawdown(read_ticks(spark, data_dir))


def whale_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 0.1% of each symbol's trades by volume, with the price one minute later."""
    return trades.whale_trades(read_ticks(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's return correlation and beta against each watch list pair."""
    watch_list = read_table(spark, data_dir, "watch_list")
    return correlation.watchlist_correlations(read_ticks(spark, data_dir), watch_list)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components of the return correlation graph."""
    return correlation.comovement_groups(read_ticks(spark, data_dir))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's loading on the common market factor."""
    return correlation.factor_loadings(read_ticks(spark, data_dir))


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall trade-size percentiles per symbol, for setting volume alerts."""
    return distributions.trade_size_quantiles(read_ticks(spark, data_dir))


def approx_distinct_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily price sketches per symbol and use them to estimate distinct price counts."""
    sketches = create_table(spark, PRICE_SKETCHES)
    sketches.overwrite(distributions.daily_price_sketches(read_ticks(spark, data_dir)))
    return distributions.distinct_price_levels(sketches.read())


def approx_busiest_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's most traded price levels (0.1% wide), as likely support or resistance."""
    return distributions.busiest_price_levels(read_ticks(spark, data_dir))
