"""Streaming jobs that predict prices and evaluate the predictions as outcomes arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tapeline.functions.clock import MINUTE, to_time
from tapeline.functions.numbers import is_finite
from tapeline.models.lines import PriceLines
from tapeline.operators.messages import parse_ticks
from tapeline.operators.scoring import (
    VOLUME_HEURISTIC,
    Scorer,
    predict_heuristic_price,
    apply_scorer,
)
from tapeline.operators.summaries import time_bucket, compute_partial_summaries
from tapeline.operators.ticks import filter_finite_ticks, filter_positive_ticks
from tapeline.sources.batched import BatchedTable
from tapeline.sources.specs import TableSpec
from tapeline.streaming.run import Sink, StreamRun

_TICK_STRUCT = (
    "struct<last_ms bigint, last_seq bigint, close double, close_volume double>"
)
MINUTE_OUTCOMES = TableSpec(
    "minute_outcomes",
    f"symbol string, minute_start timestamp, closing {_TICK_STRUCT}, next_closing {_TICK_STRUCT}",
    keys=("symbol", "minute_start"),
    dated_by="minute_start",
    batched=True,
    fold=lambda candidates: candidates.groupBy("minute_start", "symbol").agg(
        *(F.max(name).alias(name) for name in ("closing", "next_closing"))
    ),
)
MODEL_PREDICTIONS = TableSpec(
    "model_predictions",
    "seq bigint, symbol string, price double, has_model boolean, predicted_price double",
    batched=True,
)


def start_predictions(
    records: DataFrame, store: Sink, run: StreamRun, scorer: Scorer = VOLUME_HEURISTIC
) -> StreamingQuery:
    """Score every usable record and store the result as a ``PREDICTIONS`` point."""
    predictions = apply_scorer(
        filter_finite_ticks(parse_ticks(records)), scorer
    ).withColumnsRenamed(
        {
            "trend": "trend_direction",
            "price": "current_price",
            "confidence_score": "confidence",
        }
    )
    return run.append_to("predictions", predictions, store)


def start_model_scoring(
    ticks: DataFrame, model_path: str, sink: Sink, run: StreamRun
) -> StreamingQuery:
    """Load a saved ``PriceLines`` once, and append ticks with its predictions to ``sink``."""
    model = PriceLines.load(ticks.sparkSession, model_path)
    predictions = model.predict(filter_positive_ticks(ticks, any_clock=True))
    return run.append_to("model scoring", predictions, sink)


def start_prediction_outcomes(
    ticks: DataFrame, table: BatchedTable, run: StreamRun
) -> StreamingQuery:
    """Maintain a ``MINUTE_OUTCOMES`` table, the input to ``compute_prediction_outcomes``.

    Each minute's closing tick is a candidate for that minute's ``closing`` and the previous
    minute's ``next_closing``. The latest candidate is kept, so late ticks need no special handling.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        closing_tick = struct("last_ms", "last_seq", "close", "close_volume")
        candidates = (
            compute_partial_summaries(batch_df, "symbol", time_bucket(MINUTE))
            .withColumn("back_ms", explode(lit([0, MINUTE])))
            .select(
                "symbol",
                to_time(col("bucket_ms") - col("back_ms")).alias("minute_start"),
                when(col("back_ms") == 0, closing_tick).alias("closing"),
                when(col("back_ms") > 0, closing_tick).alias("next_closing"),
            )
        )
        return {
            "updates": table.append_batch(MINUTE_OUTCOMES.fold(candidates), batch_id)
        }

    return run.for_each_batch(
        "prediction outcomes", filter_positive_ticks(ticks), process_batch
    )


def compute_prediction_outcomes(minute_outcomes: DataFrame) -> DataFrame:
    """Return each minute's last prediction and whether it matched the next minute's direction."""
    close = col("closing.close")
    volume = col("closing.close_volume")
    predicted = predict_heuristic_price(close, volume)
    next_close = col("next_closing.close")
    return minute_outcomes.filter(is_finite(volume)).select(
        "symbol",
        "minute_start",
        close.alias("close"),
        predicted.alias("predicted_price"),
        next_close.alias("next_close"),
        ((predicted > close) == (next_close > close)).alias("is_hit"),
    )
