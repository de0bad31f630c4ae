"""Plans for candles, window statistics and per-symbol totals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapeline.jobs.batch import log_top_symbols
from tapeline.operators import candles, profiles
from tapeline.operators.ticks import filter_received_between
from tapeline.plans.defaults import AS_OF, LAST_BATCH_RUN, PERIOD_END, PERIOD_START
from tapeline.plans.places import create_table, read_ticks
from tapeline.sources.specs import HOURLY_SUMMARIES


def ohlcv_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly and four-hour OHLCV candles for each symbol, labelled by interval."""
    return candles.ohlcv_candles(read_ticks(spark, data_dir))


def market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's VWAP, volatility and price range over one- and four-hour windows."""
    return candles.market_stats(read_ticks(spark, data_dir))


def candle_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build consistent candle rollups at intervals from one minute to one day."""
    return candles.candle_rollups(read_ticks(spark, data_dir))


def gap_filled_candles(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Build gap-filled hourly candles for charts and models that need a regular time series."""
    return candles.gap_filled_candles(read_ticks(spark, data_dir), start, end)


def late_tick_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute hourly candles with late-arriving ticks that the scheduled refreshes missed."""
    return candles.late_tick_repairs(read_ticks(spark, data_dir))


def batch_speed_merged_view(
    spark: SparkSession, data_dir: str, last_run: datetime = LAST_BATCH_RUN
) -> DataFrame:
    """Write the batch layer's hourly summaries as of ``last_run``, then merge in later ticks."""
    ticks = read_ticks(spark, data_dir)
    batch_table = create_table(spark, HOURLY_SUMMARIES)
    batch_table.overwrite(
        candles.hourly_summaries(filter_received_between(ticks, end=last_run))
    )
    return candles.merge_layers(
        batch_table.read(), filter_received_between(ticks, start=last_run)
    )


def symbol_profiles(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each symbol's last price and total volume, with ``updated_at`` set to ``as_of``."""
    return profiles.symbol_profiles(read_ticks(spark, data_dir), as_of)


def trade_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all symbols by volume, with trade counts and time ranges, and log the top 20."""
    ranked = profiles.rank_by_volume(
        profiles.summarize_trades(read_ticks(spark, data_dir))
    )
    log_top_symbols(ranked.drop("volume_rank"))
    return ranked
