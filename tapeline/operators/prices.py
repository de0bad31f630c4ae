"""Price queries for the serving layer: recent history, the latest price and the live feed."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, greatest, lead, least, lit, sequence

from tapeline.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    format_time_of_day,
    epoch_ms,
    floor_to,
    to_time,
)
from tapeline.functions.numbers import round_to
from tapeline.operators.points import downsample, to_points
from tapeline.operators.summaries import compute_partial_summaries, summarize
from tapeline.operators.ticks import (
    filter_finite_ticks,
    filter_by_symbol,
    filter_traded_within,
)

# Serving defaults: history lookback, price staleness threshold and polling interval.
HISTORY_WINDOW_MS = 2 * HOUR
MAX_PRICE_AGE_MS = 10 * SECOND
POLL_INTERVAL_MS = 2 * SECOND
PRICE_DECIMALS = 2
POLLS_PER_CHUNK = 1800


class FittedModel(Protocol):
    """A model that needs more than the price column, such as a saved ``PriceLines``."""

    def forecast(self, prices: DataFrame) -> DataFrame:
        """Add ``forecast`` to rows with a ``symbol`` and a ``price``."""


PriceModel = Callable[[Column], Column] | FittedModel


def unchanged_price(price: Column) -> Column:
    """Default identity model. Any column-to-column function can be a model, even a pandas UDF."""
    return price


def with_served_prices(
    prices: DataFrame, model: PriceModel, decimals: int = PRICE_DECIMALS
) -> DataFrame:
    """Add rounded ``real_price`` and ``predicted_price``. The model uses the unrounded price."""
    if callable(model):
        prices = prices.withColumn("forecast", model(col("price")))
    else:
        prices = model.forecast(prices)
    source_cols = {"real_price": "price", "predicted_price": "forecast"}
    return prices.withColumns(
        {name: round_to(source, decimals) for name, source in source_cols.items()}
    )


def _format_served_prices(
    prices: DataFrame, model: PriceModel, decimals: int
) -> DataFrame:
    return with_served_prices(prices, model, decimals).select(
        "symbol",
        to_time("point_ms").alias("point_time"),
        format_time_of_day("point_ms").alias("time_label"),
        "real_price",
        "predicted_price",
    )


def price_history(
    ticks: DataFrame,
    as_of: datetime,
    symbol: str | None = None,
    model: PriceModel = unchanged_price,
    lookback_ms: int = HISTORY_WINDOW_MS,
    decimals: int = PRICE_DECIMALS,
) -> DataFrame:
    """Return the mean price and model prediction for each non-empty minute before ``as_of``.

    Each point is timestamped with the end of its minute, or ``as_of`` for the minute in progress.
    """
    recent_ticks = filter_traded_within(
        filter_by_symbol(ticks, symbol), as_of, lookback_ms
    )
    minute_means = downsample(to_points(recent_ticks)).select(
        "symbol",
        least(col("bucket_ms") + MINUTE, lit(epoch_ms(as_of))).alias("point_ms"),
        col("mean_price").alias("price"),
    )
    return _format_served_prices(minute_means, model, decimals)


def latest_prices(
    ticks: DataFrame,
    as_of: datetime,
    symbol: str | None = None,
    model: PriceModel = unchanged_price,
    max_age_ms: int = MAX_PRICE_AGE_MS,
    decimals: int = PRICE_DECIMALS,
) -> DataFrame:
    """Return each symbol's latest price before ``as_of`` with a prediction, omitting stale ones."""
    fresh_ticks = filter_finite_ticks(
        filter_traded_within(filter_by_symbol(ticks, symbol), as_of, max_age_ms)
    )
    latest_df = summarize(fresh_ticks, "symbol").select(
        "symbol", col("last_ms").alias("point_ms"), col("close").alias("price")
    )
    return _format_served_prices(latest_df, model, decimals)


def replay_live_feed(
    ticks: DataFrame,
    origin_ms: int = 0,
    poll_ms: int = POLL_INTERVAL_MS,
    max_age_ms: int = MAX_PRICE_AGE_MS,
    decimals: int = PRICE_DECIMALS,
) -> DataFrame:
    """Return the price ``latest_prices`` would serve at each poll, aligned to ``origin_ms``.

    Only the last tick between two polls is served, and it is forward-filled until the next such
    tick or until it goes stale. The window is partitioned into chunks of a fixed number of polls;
    a tick that stays fresh across a chunk boundary is replicated into both chunks.
    """
    chunk_ms = POLLS_PER_CHUNK * poll_ms
    poll_interval = lit(poll_ms).cast("long")

    def floor_to_grid(ms: Column, width_ms: int) -> Column:
        return floor_to(ms - origin_ms, width_ms) + origin_ms

    first_poll = (floor_to_grid(col("event_ms"), poll_ms) + poll_ms).alias("first_poll")
    fresh_until = col("last_ms") + max_age_ms
    chunk_starts = sequence(
        floor_to_grid(col("first_poll"), chunk_ms),
        fresh_until,
        poll_interval * POLLS_PER_CHUNK,
    )
    chunk_window = Window.partitionBy("stretch", "symbol").orderBy(
        "last_ms", "last_seq"
    )
    superseded_at = lead("first_poll").over(chunk_window)
    return (
        compute_partial_summaries(filter_finite_ticks(ticks), "symbol", first_poll)
        .where(col("first_poll") <= fresh_until)
        .withColumn("stretch", explode(chunk_starts))
        .select(
            "symbol",
            greatest("first_poll", "stretch").alias("shown_from"),
            least(fresh_until, superseded_at - 1, col("stretch") + chunk_ms - 1).alias(
                "until"
            ),
            to_time("last_ms").alias("point_time"),
            round_to("close", decimals).alias("real_price"),
        )
        .where(col("shown_from") <= col("until"))
        .withColumn("poll", explode(sequence("shown_from", "until", poll_interval)))
        .select(
            "symbol", to_time("poll").alias("poll_time"), "point_time", "real_price"
        )
    )
