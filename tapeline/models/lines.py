"""Per-symbol linear regression, fitted by least squares using SQL aggregate functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    exp,
    lag,
    regr_intercept,
    regr_slope,
    when,
)

from tapeline.functions.clock import MINUTE, to_time
from tapeline.functions.numbers import clamp, is_finite, round_to
from tapeline.operators.indicators import compute_intraday_returns, minute_closes
from tapeline.operators.lookup import LookupTable
from tapeline.operators.stretches import along_stretch, in_stretches, own_rows
from tapeline.operators.prices import PRICE_DECIMALS

MIN_PAIRS = 20
MIN_OPENS = 10
MAX_LOG_MOVE = 0.1
LINE_SCHEMA = "symbol string, pair_count bigint, intercept double, slope double"


def fit_lag_regression(
    series: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Regress ``value_col`` on ``previous`` for each group with at least ``MIN_PAIRS`` pairs.

    If ``previous`` is constant within a group, ``varies`` is false and the slope is zero.
    """
    has_variance = F.min("previous") < F.max("previous")
    slope = when(has_variance, regr_slope(value_col, "previous")).otherwise(0.0)
    return (
        series.filter(col("previous").isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("pair_count"),
            has_variance.alias("varies"),
            (avg(value_col) - slope * avg("previous")).alias("intercept"),
            slope.alias("slope"),
        )
        .filter(col("pair_count") >= MIN_PAIRS)
    )


class PriceLines:
    """Linear models that predict a later price, one for each symbol with enough history."""

    def __init__(self, coefficients: DataFrame):
        self.lines = coefficients

    @classmethod
    def fit(cls, ticks: DataFrame) -> PriceLines:
        """Regress each minute close of ``ticks`` on the previous close."""
        closes = in_stretches(minute_closes(ticks), preceding=1)
        pairs = own_rows(
            closes.withColumn("previous", lag("close").over(along_stretch()))
        )
        coefficients = fit_lag_regression(pairs, ["symbol"], "close")
        return cls(coefficients.filter("varies").drop("varies"))

    @classmethod
    def fit_candles(cls, candles: DataFrame, min_opens: int = MIN_OPENS) -> PriceLines:
        """Regress ``close_price`` on ``open_price`` for symbols with enough distinct opens."""
        open_col, close_col = "open_price", "close_price"
        coefficients = (
            candles.filter(is_finite(open_col) & is_finite(close_col))
            .groupBy("symbol")
            .agg(
                count("*").alias("pair_count"),
                regr_intercept(close_col, open_col).alias("intercept"),
                regr_slope(close_col, open_col).alias("slope"),
                count_distinct(open_col).alias("opens"),
            )
        )
        return cls(coefficients.filter(col("opens") >= min_opens).drop("opens"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceLines:
        """Load the coefficients saved at ``path``."""
        return cls(spark.read.schema(LINE_SCHEMA).parquet(path))

    def save(self, path: str) -> None:
        """Save the coefficients as Parquet. The path must be new: a saved model may be in use."""
        self.lines.write.parquet(path)

    def forecast(self, prices: DataFrame) -> DataFrame:
        """Add ``has_model`` and ``forecast``, which defaults to the price if there is no model.

        The coefficients are read once, at call time, even if ``prices`` is a streaming DataFrame.
        """
        prediction = col("intercept") + col("slope") * col("price")
        return (
            LookupTable(self.lines, ["symbol"])
            .join(prices, spread_by="price", how="left")
            .select(
                *prices.columns,
                col("slope").isNotNull().alias("has_model"),
                coalesce(prediction, "price").alias("forecast"),
            )
        )

    def predict(self, ticks: DataFrame, decimals: int = PRICE_DECIMALS) -> DataFrame:
        """Like ``forecast``, but round the result and return it as ``predicted_price``."""
        predicted = round_to("forecast", decimals)
        return (
            self.forecast(ticks)
            .withColumn("predicted_price", predicted)
            .drop("forecast")
        )


def walk_forward_forecasts(ticks: DataFrame) -> DataFrame:
    """Forecast the next close from the latest return, using the previous day's regression."""
    day_keys = ["symbol", "trade_date"]
    returns = compute_intraday_returns(ticks, MINUTE)
    prev_return = lag("log_return").over(
        Window.partitionBy(*day_keys).orderBy("bucket_ms")
    )
    coefficients = fit_lag_regression(
        returns.withColumn("previous", prev_return), day_keys, "log_return"
    )
    predicted_return = col("intercept") + col("slope") * col("log_return")
    return returns.join(
        coefficients.withColumn("trade_date", date_add("trade_date", 1)), day_keys
    ).select(
        "symbol",
        to_time("bucket_ms").alias("minute_start"),
        "close",
        "pair_count",
        (
            col("close") * exp(clamp(predicted_return, -MAX_LOG_MOVE, MAX_LOG_MOVE))
        ).alias("predicted_price"),
    )
