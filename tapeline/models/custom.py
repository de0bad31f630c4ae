"""Apply a user-defined Python model to a sliding window of each symbol's minute closes."""

from __future__ import annotations

import json
import statistics
from collections.abc import Callable
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list

from tapeline.functions.clock import MINUTE, to_time
from tapeline.functions.json import parse_object
from tapeline.operators.scoring import (
    PREDICTION_SCHEMA,
    Scorer,
    make_python_scorer,
    apply_scorer,
)
from tapeline.operators.stretches import along_stretch, in_stretches, own_rows
from tapeline.operators.summaries import summarize_by_bucket
from tapeline.operators.ticks import filter_finite_ticks

# Takes closing prices, oldest first, and returns a serialized JSON object.
WindowModel = Callable[[list[float]], str]
DRIFT_WINDOW = 16


def median_drift(closes: list[float]) -> str:
    """Example model that predicts the last close plus the median recent price change."""
    if len(closes) < DRIFT_WINDOW:
        raise ValueError(f"{DRIFT_WINDOW} closes are needed")
    deltas = [curr - prev for prev, curr in pairwise(closes)]
    drift = statistics.median(deltas)
    return json.dumps(
        {
            "predicted_price": closes[-1] + drift,
            "trend": "UP" if drift > 0 else "DOWN",
            "confidence_score": sum((delta > 0) == (drift > 0) for delta in deltas)
            / len(deltas),
        }
    )


def window_forecasts(
    ticks: DataFrame,
    model: WindowModel,
    window_size: int,
    schema: str = PREDICTION_SCHEMA,
    fallback: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Run ``model`` for each symbol and minute, and parse its output with the DDL ``schema``.

    The model receives up to ``window_size`` closes, ending with the current minute. If it raises or
    returns anything other than a JSON object, the output fields come from ``fallback(close)``, or
    are null if there is no fallback.
    """

    def try_predict(closes: list[float]) -> str | None:
        try:
            return str(model(closes))
        except Exception:
            return None

    def predict_batch(windows: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            {"answer": [try_predict(closes.tolist()) for closes in windows]}
        )

    series = summarize_by_bucket(filter_finite_ticks(ticks), MINUTE).select(
        "symbol", "bucket_ms", "close"
    )
    recent_closes = collect_list("close").over(
        along_stretch().rowsBetween(1 - window_size, 0)
    )
    windowed = own_rows(
        in_stretches(series, window_size - 1).withColumn("closes", recent_closes)
    ).select("symbol", to_time("bucket_ms").alias("minute_start"), "close", "closes")
    # Inference dominates the cost, so rebalance rows evenly instead of partitioning by symbol.
    scored = apply_scorer(
        windowed.hint("rebalance"),
        make_python_scorer(predict_batch, ["closes"], "answer string"),
    )
    output_parser = Scorer(
        ("close", "answer"),
        schema,
        score=lambda _, raw_output: parse_object(raw_output, schema),
        fallback=fallback and (lambda close, _: fallback(close)),
    )
    return apply_scorer(scored, output_parser).drop("closes", "answer")
