"""Forecasting models trained on ticks before a cutoff and evaluated on ticks after it.

Each function saves its fitted pipeline to ``model_path``, reloads it for prediction, and logs its
test error alongside a baseline's. The path must not exist: a saved model may be in use, so it is
never overwritten. Without training data, nothing is fitted or saved, the forecast falls back to the
baseline, and the metrics show ``trained_rows=0``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, lit, log, when

from tapeline.functions.clock import HOUR, MINUTE, epoch_ms, to_time
from tapeline.functions.numbers import clamp
from tapeline.models.features import (
    DIRECTION_FEATURES,
    MAX_MOVE,
    MOVE_FEATURES,
    VOLATILITY_FEATURES,
    VOLATILITY_FLOOR,
    hourly_features,
    log_volatility,
    minute_features,
)
from tapeline.reporting import log_metrics
from tapeline.workspace import materialize

# Cap price errors at this log ratio so that bad prints don't dominate the metric.
ERROR_CAP = 0.01
# Symbols whose per-minute moves are below this get roughly equal training weights.
QUIET_MOVE_THRESHOLD = 5e-4


def _split(
    df: DataFrame, label: Column, cutoff: datetime, width_ms: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and test sets by time.

    The training set has the labeled rows whose next bucket ends by the cutoff. The test set has all
    rows at or after the cutoff.
    """
    is_label_known = col("bucket_ms") + 2 * width_ms <= epoch_ms(cutoff)
    train_df = df.filter(is_label_known & label.isNotNull()).withColumn(
        "label", label.cast("double")
    )
    return train_df, df.filter(col("bucket_ms") >= epoch_ms(cutoff))


def _fit_save_load(
    estimator: Estimator,
    feature_cols: Sequence[str],
    train_df: DataFrame,
    model_path: str,
) -> tuple[PipelineModel | None, int]:
    """Fit, save and reload a pipeline. Return it (None without data) and the training row count."""
    train_count = train_df.count()
    if not train_count:
        return None, 0
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    Pipeline(stages=[assembler, estimator]).fit(train_df).save(model_path)
    return PipelineModel.load(model_path), train_count


def _with_predicted_change(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add the predicted change as ``prediction``, defaulting to zero if there is no model."""
    return model.transform(df) if model else df.withColumn("prediction", lit(0.0))


def _log_error_metrics(
    job: str,
    train_count: int,
    forecasts: DataFrame,
    model_error: Column,
    baseline_error: Column,
) -> None:
    metrics = forecasts.agg(
        count(model_error).alias("tested"),
        avg(model_error).alias("model_error"),
        avg(baseline_error).alias("baseline_error"),
    )
    log_metrics(job, trained_rows=train_count, **metrics.first().asDict())


def forecast_prices(ticks: DataFrame, cutoff: datetime, model_path: str) -> DataFrame:
    """Forecast the next minute's close from recent drift. The baseline is an unchanged price.

    A few volatile symbols would dominate an ordinary least squares fit, so price jumps are excluded
    from training and each row is weighted inversely to its symbol's recent volatility.
    """
    weight = 1 / (col("usual_move") + QUIET_MOVE_THRESHOLD)
    features_df = (
        minute_features(ticks).withColumn("weight", weight).drop(*DIRECTION_FEATURES)
    )
    log_return = log(col("next_close") / col("anchor"))
    is_inlier = (F.abs(log_return) < MAX_MOVE) & (F.abs("drift_1") < MAX_MOVE)
    train_df, test_df = _split(
        materialize(features_df), when(is_inlier, log_return), cutoff, MINUTE
    )
    regression = LinearRegression(
        solver="normal", fitIntercept=False, regParam=1e-6, weightCol="weight"
    )
    model, train_count = _fit_save_load(regression, MOVE_FEATURES, train_df, model_path)
    predicted_return = clamp("prediction", -MAX_MOVE, MAX_MOVE)
    forecasts = _with_predicted_change(model, test_df).select(
        "symbol",
        to_time("bucket_ms").alias("minute_start"),
        "close",
        "next_close",
        (col("anchor" if model else "close") * exp(predicted_return)).alias(
            "predicted_price"
        ),
    )

    def abs_log_error(col_name: str) -> Column:
        return clamp(F.abs(log(col(col_name) / col("next_close"))), 0.0, ERROR_CAP)

    _log_error_metrics(
        "price model",
        train_count,
        forecasts,
        abs_log_error("predicted_price"),
        abs_log_error("close"),
    )
    return forecasts


def forecast_trends(ticks: DataFrame, cutoff: datetime, model_path: str) -> DataFrame:
    """Forecast the probability that the next minute closes higher, and derive a trend label.

    The metric is the Brier score (mean squared error). The baseline is the fraction of up moves in
    the training set.
    """
    went_up = col("next_close") > col("close")
    features_df = minute_features(ticks).select(
        "symbol", "bucket_ms", went_up.alias("went_up"), *DIRECTION_FEATURES
    )
    train_df, test_df = _split(materialize(features_df), col("went_up"), cutoff, MINUTE)
    classifier = LogisticRegression(regParam=1e-3, tol=1e-4)
    model, train_count = _fit_save_load(
        classifier, DIRECTION_FEATURES, train_df, model_path
    )
    up_probability = vector_to_array("probability")[1] if model else lit(0.5)
    forecasts = (model.transform(test_df) if model else test_df).select(
        "symbol",
        to_time("bucket_ms").alias("minute_start"),
        "went_up",
        up_probability.alias("up_probability"),
        when(up_probability > 0.5, "UP").otherwise("DOWN").alias("trend"),
    )
    base_rate = train_df.agg(avg("label")).first()[0]
    actual = col("went_up").cast("double")
    errors = (
        (actual - forecast) ** 2 for forecast in (col("up_probability"), base_rate)
    )
    _log_error_metrics("trend classifier", train_count, forecasts, *errors)
    return forecasts


def forecast_volatility(
    ticks: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Forecast the next hour's volatility. The baseline is unchanged volatility."""
    log_change = log_volatility("next_volatility") - col("level")
    train_df, test_df = _split(
        materialize(hourly_features(ticks)), log_change, cutoff, HOUR
    )
    regression = LinearRegression(solver="normal", regParam=1e-3)
    model, train_count = _fit_save_load(
        regression, VOLATILITY_FEATURES, train_df, model_path
    )
    predicted_volatility = exp(col("level") + col("prediction")) - VOLATILITY_FLOOR
    forecasts = _with_predicted_change(model, test_df).select(
        "symbol",
        to_time("bucket_ms").alias("hour_start"),
        "volatility",
        "next_volatility",
        greatest(predicted_volatility, lit(0.0)).alias("predicted_volatility"),
    )

    def abs_log_error(col_name: str) -> Column:
        return F.abs(log_volatility(col_name) - log_volatility("next_volatility"))

    errors = (abs_log_error("predicted_volatility"), abs_log_error("volatility"))
    _log_error_metrics("volatility model", train_count, forecasts, *errors)
    return forecasts
