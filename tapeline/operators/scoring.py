"""Scoring ticks with price predictions and backtesting those predictions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    pandas_udf,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tapeline.functions.clock import MINUTE
from tapeline.functions.numbers import is_finite, round_to
from tapeline.operators.asof import with_forward_price
from tapeline.operators.ticks import filter_positive_ticks


@dataclass(frozen=True)
class Scorer:
    """A scoring function with its input columns and DDL output schema.

    ``score`` maps the input columns to a struct, which is null for rows that fail to score.
    ``fallback`` computes the struct for those rows; without a fallback their fields are null.
    """

    inputs: Sequence[str]
    schema: str
    score: Callable[..., Column]
    fallback: Callable[..., Column] | None = None


def make_python_scorer(
    score_fn: Callable[..., pd.DataFrame],
    inputs: Sequence[str],
    schema: str,
    fallback: Callable[..., Column] | None = None,
) -> Scorer:
    """Build a scorer from a function that maps one pandas Series per input to a pandas DataFrame.

    The function runs on Arrow batches. If it raises, the batch is bisected recursively to isolate
    the failing rows, so only those get the fallback. Errors that are not row-specific, such as a
    missing module or a result of the wrong shape, fail the job.
    """
    field_names = StructType.fromDDL(schema).fieldNames()

    def score_batch(columns: list[pd.Series]) -> list[pd.DataFrame]:
        index = columns[0].index
        try:
            result = score_fn(
                *(column.reset_index(drop=True).copy() for column in columns)
            )
        except (ImportError, NameError, MemoryError):
            raise
        except Exception:
            return bisect_and_retry(columns) if len(index) > 1 else []
        return [result[field_names].sort_index().set_axis(index).assign(succeeded=True)]

    def bisect_and_retry(columns: list[pd.Series]) -> list[pd.DataFrame]:
        midpoint = len(columns[0]) // 2
        halves = (slice(None, midpoint), slice(midpoint, None))
        return [
            chunk
            for half in halves
            for chunk in score_batch([c.iloc[half] for c in columns])
        ]

    @pandas_udf(f"{schema}, succeeded boolean")
    def safe_score_udf(batch: pd.DataFrame) -> pd.DataFrame:
        chunks = score_batch([batch[name] for name in batch.columns])
        scored = (
            pd.concat(chunks)
            if chunks
            else pd.DataFrame(columns=[*field_names, "succeeded"])
        )
        return (
            scored
            if len(scored) == len(batch)
            else scored.astype(object).reindex(batch.index)
        )

    def score(*columns: Column) -> Column:
        result = safe_score_udf(struct(*columns))
        return when(result["succeeded"], result.dropFields("succeeded"))

    return Scorer(inputs, schema, score, fallback)


def apply_scorer(df: DataFrame, scorer: Scorer) -> DataFrame:
    """Add the scorer's output fields to every row as typed columns."""
    inputs = [col(name) for name in scorer.inputs]
    score_fns = (
        [scorer.score] if scorer.fallback is None else [scorer.score, scorer.fallback]
    )
    result = coalesce(
        *(fn(*inputs).cast(f"struct<{scorer.schema}>") for fn in score_fns)
    )
    return df.withColumn("scorer_result", result).select(*df.columns, "scorer_result.*")


# Volume heuristic parameters: the volume that doubles the predicted price, the price ratio above
# which a rise is strong, and the confidence intercept, slope and cap.
PRICE_DOUBLING_VOLUME = 10000
STRONG_UP_RATIO = 1.0001
BASE_CONFIDENCE = 0.5
CONFIDENCE_PER_UNIT_VOLUME = 0.00001
MAX_CONFIDENCE = 0.99
PREDICTION_DECIMALS = 4


def predict_heuristic_price(price: Column, volume: Column) -> Column:
    """Return the unrounded price predicted by the volume heuristic."""
    return price * (1 + volume / PRICE_DOUBLING_VOLUME)


def classify_trend(price: Column, predicted: Column) -> Column:
    """Classify a prediction as 'STRONG UP', 'UP' or 'DOWN'. An unchanged price is 'DOWN'."""
    strong_up = when(predicted > price * STRONG_UP_RATIO, "STRONG UP")
    return strong_up.when(predicted > price, "UP").otherwise("DOWN")


def _heuristic_score(price: Column, volume: Column) -> Column:
    predicted = predict_heuristic_price(price, volume)
    confidence = least(
        BASE_CONFIDENCE + volume * CONFIDENCE_PER_UNIT_VOLUME, lit(MAX_CONFIDENCE)
    )
    fields = (
        round_to(predicted, PREDICTION_DECIMALS),
        classify_trend(price, predicted),
        confidence,
    )
    return when(is_finite(price) & is_finite(volume), struct(*fields))


def unknown_trend(price: Column, *_: Column) -> Column:
    """Return the fallback prediction: the unchanged price, 'UNKNOWN' trend and zero confidence."""
    return struct(price, lit("UNKNOWN"), lit(0.0))


PREDICTION_SCHEMA = "predicted_price double, trend string, confidence_score double"
VOLUME_HEURISTIC = Scorer(
    ("price", "volume"), PREDICTION_SCHEMA, _heuristic_score, unknown_trend
)


def backtest_heuristic(
    ticks: DataFrame, horizon_ms: int = MINUTE, tolerance_ms: int = MINUTE
) -> DataFrame:
    """Compute the volume heuristic's hit count and error by symbol and trend.

    The error of a naive no-change forecast is included as a baseline. The actual price is the first
    one at least ``horizon_ms`` after the prediction, if it occurs within a further ``tolerance_ms``.
    """
    trades = filter_positive_ticks(ticks, any_clock=True).drop("received_at")
    labeled_trades = with_forward_price(trades, horizon_ms, tolerance_ms).where(
        is_finite("volume")
    )
    price = col("price")
    actual = col("found_price")
    predicted = predict_heuristic_price(price, col("volume"))
    return labeled_trades.groupBy(
        "symbol", classify_trend(price, predicted).alias("trend")
    ).agg(
        count("*").alias("prediction_count"),
        count(actual).alias("resolved_count"),
        count_if((predicted > price) == (actual > price)).alias("hit_count"),
        avg(100 * F.abs(predicted - actual) / actual).alias("error_pct"),
        avg(100 * F.abs(price - actual) / actual).alias("naive_error_pct"),
    )
