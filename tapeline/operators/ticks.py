"""Filters that select the ticks a computation can use.

A tick has ``seq``, ``symbol``, ``price``, ``volume``, ``event_ms`` and ``received_at``. The first
four filters below are progressively stricter: each returns a subset of the previous one.

An epoch value in the wrong unit can put ``event_ms`` outside the supported timestamp range. Such
ticks must be excluded from results that contain timestamps or dates. Computations that only order
by event time can pass ``any_clock`` to skip the range check.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, lower, unix_millis

from tapeline.functions.clock import (
    epoch_ms,
    timestamp_literal,
    is_valid_epoch_ms,
    to_date,
)
from tapeline.functions.numbers import is_finite, is_positive


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a non-null symbol and price. NaN prices are kept."""
    return ticks.filter(col("symbol").isNotNull() & col("price").isNotNull())


def filter_timestamped_ticks(ticks: DataFrame, any_clock: bool = False) -> DataFrame:
    """Return valid ticks that have an event time, as required for candles."""
    return filter_valid_ticks(ticks).filter(
        isnotnull("event_ms") if any_clock else is_valid_epoch_ms("event_ms")
    )


def filter_finite_ticks(ticks: DataFrame, any_clock: bool = False) -> DataFrame:
    """Return timestamped ticks with a finite price, as required for charts."""
    return filter_timestamped_ticks(ticks, any_clock).filter(is_finite("price"))


def filter_positive_ticks(ticks: DataFrame, any_clock: bool = False) -> DataFrame:
    """Return timestamped ticks with a finite positive price, as required for ratios and returns."""
    return filter_timestamped_ticks(ticks, any_clock).filter(is_positive("price"))


def filter_traded_since(ticks: DataFrame, start: datetime) -> DataFrame:
    """Return ticks with an event time at or after ``start``, with no upper bound."""
    return ticks.filter(col("event_ms") >= epoch_ms(start))


def filter_traded_within(
    ticks: DataFrame, as_of: datetime, lookback_ms: int
) -> DataFrame:
    """Return ticks with an event time in ``[as_of - lookback_ms, as_of)``.

    Also filters on ``event_date``, if present, to enable partition pruning.
    """
    start = lit(epoch_ms(as_of) - lookback_ms)
    end = lit(epoch_ms(as_of))
    if "event_date" in ticks.columns:
        ticks = ticks.filter(
            col("event_date").between(to_date(start), to_date(end - 1))
        )
    return ticks.filter((col("event_ms") >= start) & (col("event_ms") < end))


def filter_received_between(
    df: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return rows received in ``[start, end)``. Both bounds are optional."""
    if start is not None:
        df = df.filter(col("received_at") >= timestamp_literal(start))
    if end is not None:
        df = df.filter(col("received_at") < timestamp_literal(end))
    return df


def drop_future_dated_ticks(ticks: DataFrame, max_clock_skew_ms: int) -> DataFrame:
    """Keep ticks whose event time is at most ``max_clock_skew_ms`` after ``received_at``."""
    return ticks.filter(
        col("event_ms") <= unix_millis("received_at") + max_clock_skew_ms
    )


def filter_by_symbol(df: DataFrame, symbol: str | None) -> DataFrame:
    """Return rows matching the upper-cased ``symbol``, or all rows if it is ``None``."""
    return df if symbol is None else df.filter(col("symbol") == symbol.upper())


def filter_by_watch_list(df: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return rows whose lower-cased symbol matches a ``pair_name`` in the watch list."""
    return df.join(watch_list, lower("symbol") == col("pair_name"), "left_semi")
