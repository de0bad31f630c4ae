"""Point-in-time forecasting features: a row's features never use ticks from later buckets.

Features are ratios rather than prices, so one model works for all symbols, including unseen ones.
Columns prefixed with ``next_`` do look ahead, as they are the forecast targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, avg, coalesce, col, lead, lit, log, when

from tapeline.functions.clock import HOUR, MINUTE
from tapeline.functions.numbers import clamp, round_to
from tapeline.operators.candles import METRIC_DECIMALS, mean_price, volatility
from tapeline.operators.stretches import along_stretch, in_stretches, own_rows
from tapeline.operators.summaries import summarize_by_bucket
from tapeline.operators.ticks import filter_positive_ticks

# Log-return limits: the threshold for treating an isolated close as a bad print, and the clip bound.
BAD_PRINT_THRESHOLD = 0.02
MAX_MOVE = 0.005

DRIFT_SPANS = (1, 3, 10)
MOVE_FEATURES = (
    *(f"drift_{span}" for span in DRIFT_SPANS),
    "above_mean",
    "market_drift",
)
DIRECTION_FEATURES = (*(f"relative_{name}" for name in MOVE_FEATURES), "flat_share")
FLAT_WINDOW_MINUTES = 30
# Number of preceding closes a feature can depend on, including two for bad print detection.
FEATURE_LOOKBACK = max(FLAT_WINDOW_MINUTES, *DRIFT_SPANS) + 2

# Offset added to volatility (in percent) before the log transform.
VOLATILITY_FLOOR = 0.01
SHORT_HOURS, LONG_HOURS = 6, 48
VOLATILITY_FEATURES = (
    "level",
    "to_short_mean",
    "to_long_mean",
    "market_to_long_mean",
    "activity",
)


def _trailing_mean(value: Column, window_size: int) -> Column:
    return avg(value).over(along_stretch().rowsBetween(1 - window_size, 0))


def _next_bucket_value(col_name: str, width_ms: int) -> Column:
    is_adjacent = lead("bucket_ms").over(along_stretch()) == col("bucket_ms") + width_ms
    return when(is_adjacent, lead(col_name).over(along_stretch()))


def _market_mean(col_name: str) -> Column:
    return avg(col_name).over(Window.partitionBy("bucket_ms"))


def minute_features(ticks: DataFrame) -> DataFrame:
    """Compute ``close``, ``next_close``, ``anchor`` and the features per symbol and traded minute.

    ``anchor`` is the close, or the previous close if the price jumps after two stable closes (a bad
    print). Drifts are the per-minute log returns of ``anchor``. The relative features are
    normalized by the trailing mean absolute return.
    """

    def lag(col_name: str, offset: int = 1) -> Column:
        return F.lag(col_name, offset).over(along_stretch())

    def drift(span: int) -> Column:
        elapsed_minutes = (col("bucket_ms") - lag("bucket_ms", span)) / MINUTE
        return coalesce(
            log(col("anchor") / lag("anchor", span)) / elapsed_minutes, lit(0.0)
        )

    abs_return = F.abs(log(col("close") / lag("close")))
    prev_abs_return = F.abs(log(lag("close") / lag("close", 2)))
    is_bad_print = (abs_return > BAD_PRINT_THRESHOLD) & (
        prev_abs_return < BAD_PRINT_THRESHOLD / 2
    )
    drift_cols = {f"drift_{span}": drift(span) for span in DRIFT_SPANS}
    above_mean = log(col("close") / mean_price())
    has_normal_range = log(col("high") / col("low")) < BAD_PRINT_THRESHOLD
    minute_bars = summarize_by_bucket(filter_positive_ticks(ticks), MINUTE).select(
        "symbol",
        "bucket_ms",
        "close",
        when(has_normal_range, above_mean).otherwise(0.0).alias("above_mean"),
    )
    anchor = when(is_bad_print, lag("close")).otherwise(col("close"))
    return (
        in_stretches(minute_bars, FEATURE_LOOKBACK, following=1)
        .withColumns(
            {"next_close": _next_bucket_value("close", MINUTE), "anchor": anchor}
        )
        .withColumns(drift_cols)
        .withColumns(
            {
                name: clamp(name, -MAX_MOVE, MAX_MOVE)
                for name in [*drift_cols, "above_mean"]
            }
        )
        .withColumns(
            {
                "usual_move": _trailing_mean(F.abs("drift_1"), FLAT_WINDOW_MINUTES),
                "flat_share": _trailing_mean(
                    (col("drift_1") == 0).cast("int"), FLAT_WINDOW_MINUTES
                ),
            }
        )
        .transform(own_rows)
        .withColumn("market_drift", _market_mean("drift_1"))
        .withColumns(
            {
                f"relative_{name}": atan2(name, 2 * col("usual_move"))
                for name in MOVE_FEATURES
            }
        )
    )


def log_volatility(col_name: str) -> Column:
    """Convert a volatility column to the log scale used for forecasting."""
    return log(col(col_name) + VOLATILITY_FLOOR)


def hourly_features(ticks: DataFrame) -> DataFrame:
    """Compute ``volatility``, ``next_volatility`` and the features per symbol and hour.

    Hours with fewer than two trades are dropped. The features assume that volatility reverts to the
    symbol's mean, unless the whole market has deviated from its own mean.
    """
    level = col("level")
    hourly_bars = (
        summarize_by_bucket(filter_positive_ticks(ticks), HOUR)
        .filter(col("trade_count") > 1)
        .withColumn("volatility", round_to(volatility(), METRIC_DECIMALS))
        .select(
            "symbol", "bucket_ms", "volatility", log("trade_count").alias("activity")
        )
        .withColumn("level", log_volatility("volatility"))
    )
    return (
        in_stretches(hourly_bars, LONG_HOURS - 1, following=1)
        .withColumns(
            {
                "next_volatility": _next_bucket_value("volatility", HOUR),
                "to_short_mean": _trailing_mean(level, SHORT_HOURS) - level,
                "to_long_mean": _trailing_mean(level, LONG_HOURS) - level,
            }
        )
        .transform(own_rows)
        .withColumn("market_to_long_mean", _market_mean("to_long_mean"))
    )
