"""Plans that run the speed layer's streaming jobs until all available input is processed.

Each plan returns the final contents of its sink, or the result of a query on that sink.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapeline.models.lines import PriceLines
from tapeline.operators.candles import CANDLE_COLUMNS, to_candles, to_stats
from tapeline.operators.market import market_summary
from tapeline.operators.messages import parse_alerts, parse_ticks
from tapeline.operators.periods import merge_daily_periods
from tapeline.operators.points import compute_daily_point_stats
from tapeline.operators.prices import HISTORY_WINDOW_MS
from tapeline.operators.served import serve_prices
from tapeline.operators.ticks import filter_received_between
from tapeline.plans.defaults import (
    AS_OF,
    FIRST_COMPACTION,
    RULES_EDITED_AT,
    TRAINING_CUTOFF,
)
from tapeline.plans.places import create_table, price_log, read_rules, read_ticks
from tapeline.sources.specs import STREAMED_TICKS
from tapeline.sources.tables import read_table, replay_table, stream_table
from tapeline.sources.timeseries import MARKET_DATA, PREDICTIONS, PointStore
from tapeline.sources.topics import FolderTopic
from tapeline.streaming import aggregates, alerts, ingest, predictions, replay
from tapeline.streaming.run import StreamRun
from tapeline.workspace import new_scratch_path


def _create_stream_run(spark: SparkSession, every: str | None = None) -> StreamRun:
    return StreamRun(new_scratch_path(spark, "progress"), every)


def _create_topic(spark: SparkSession, label: str) -> FolderTopic:
    return FolderTopic(spark, new_scratch_path(spark, label))


def _read_tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "ticks")


def _replay_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, data_dir, "ticks")


def ingest_trade_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return the ticks published for watched pairs, with frame numbers."""
    frames = stream_table(spark, data_dir, "feed_frames")
    watch_list = read_table(spark, data_dir, "watch_list")
    topic = _create_topic(spark, "price_log")
    ingest.start_feed_ingest(
        frames, watch_list, topic, _create_stream_run(spark)
    ).awaitTermination()
    return (
        parse_ticks(topic.messages())
        .withColumnRenamed("seq", "frame_no")
        .drop("received_at")
    )


def stream_parsed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each price log record into a typed tick, with nulls for unparseable fields."""
    records = price_log(spark, data_dir).stream()
    table = create_table(spark, STREAMED_TICKS)
    ingest.start_tick_parser(
        records, _create_stream_run(spark), table
    ).awaitTermination()
    return table.current().drop("received_at")


def _build_market_data_store(spark: SparkSession, data_dir: str) -> PointStore:
    records = price_log(spark, data_dir).stream()
    store = PointStore(spark, new_scratch_path(spark, "points"), MARKET_DATA)
    ingest.start_market_data(
        records, store, _create_stream_run(spark)
    ).awaitTermination()
    return store


def stream_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market data points that the speed layer stores for serving queries."""
    return MARKET_DATA.for_readers(_build_market_data_store(spark, data_dir).read())


def stream_market_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the market summary end to end, from the price log through the point store."""
    return market_summary(
        _build_market_data_store(spark, data_dir).read_range(as_of, HISTORY_WINDOW_MS),
        as_of,
    )


def serve_stored_prices(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Serve all history and live requests from the point store, using a saved model."""
    model_path = model_path or new_scratch_path(spark, "price_lines")
    hourly_candles = read_table(spark, data_dir, "prior_candles").filter(
        col("interval_label") == "1h"
    )
    PriceLines.fit_candles(hourly_candles).save(model_path)
    requests = read_table(spark, data_dir, "view_requests")
    store = _build_market_data_store(spark, data_dir)
    return serve_prices(requests, store.read(), PriceLines.load(spark, model_path))


def point_store_compaction(
    spark: SparkSession, data_dir: str, compacted_at: datetime = FIRST_COMPACTION
) -> DataFrame:
    """Return daily point store statistics after stopping the stream twice for compaction."""
    store = PointStore(spark, new_scratch_path(spark, "points"), MARKET_DATA)
    replay.replay_market_data(price_log(spark, data_dir), store, [compacted_at])
    return compute_daily_point_stats(store.read())


def stream_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed ticks and return the stored predicted price, trend and confidence."""
    records = price_log(spark, data_dir).stream()
    store = PointStore(spark, new_scratch_path(spark, "points"), PREDICTIONS)
    predictions.start_predictions(
        records, store, _create_stream_run(spark)
    ).awaitTermination()
    return PREDICTIONS.for_readers(store.read())


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price per symbol. Out-of-order ticks never overwrite a newer price."""
    records = price_log(spark, data_dir).stream()
    table = create_table(spark, aggregates.LATEST_PRICES)
    aggregates.start_latest_prices(
        records, table, _create_stream_run(spark)
    ).awaitTermination()
    return table.read_or_empty()


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published alert messages, one per matching rule and tick."""
    records = price_log(spark, data_dir).stream()
    topic = _create_topic(spark, "alerts")
    query = alerts.start_alerts(
        records, lambda: read_rules(spark, data_dir), topic, _create_stream_run(spark)
    )
    query.awaitTermination()
    rule_columns = ("user_id", "symbol", "target_value")
    tick_columns = ("price", "volume", "event_ms")
    return parse_alerts(topic.messages()).select(
        "message_key", "alert_id", "seq", *rule_columns, *tick_columns
    )


def stream_alerts_with_rule_edits(
    spark: SparkSession, data_dir: str, edited_at: datetime = RULES_EDITED_AT
) -> DataFrame:
    """Return alerts from one running job, applying accumulated rule edits at ``edited_at``."""
    rules = read_rules(spark, data_dir)
    edits = read_table(spark, data_dir, "alert_edits")
    topic = _create_topic(spark, "alerts")
    replay.replay_alerts(price_log(spark, data_dir), rules, edits, [edited_at], topic)
    published_alerts = parse_alerts(topic.messages())
    return published_alerts.select(
        "alert_id", "seq", "symbol", "price", "volume", "target_value"
    )


def stream_one_shot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per triggered rule, for the first matching tick in arrival order."""
    topic = _create_topic(spark, "alerts")
    alerts.start_one_shot_alerts(
        _replay_ticks(spark, data_dir),
        lambda: read_rules(spark, data_dir),
        topic,
        _create_stream_run(spark),
    ).awaitTermination()
    published_alerts = parse_alerts(topic.messages())
    return published_alerts.select("alert_id", "user_id", "seq", "price", "received_at")


def stream_resend_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks resent by producer retries and return the clean tick table."""
    ticks = _replay_ticks(spark, data_dir)
    table = create_table(spark, ingest.CLEAN_TICKS)
    ingest.start_tick_deduplication(
        ticks, table, _create_stream_run(spark)
    ).awaitTermination()
    return table.current()


def _build_live_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    ticks = _read_tick_stream(spark, data_dir)
    table = create_table(spark, aggregates.LIVE_CANDLES)
    aggregates.start_candles(ticks, table, _create_stream_run(spark)).awaitTermination()
    return table.current()


def stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed hourly and four-hour candles, updated for late-arriving ticks."""
    return to_candles(_build_live_candles(spark, data_dir)).select(*CANDLE_COLUMNS)


def stream_market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return VWAP and volatility per hourly and four-hour window, including open windows."""
    return to_stats(_build_live_candles(spark, data_dir))


def stream_closed_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly statistics, emitted once per window ten minutes after it ends."""
    ticks = _replay_ticks(spark, data_dir)
    table = create_table(spark, aggregates.CLOSED_WINDOWS)
    aggregates.start_closed_windows(
        ticks, table, _create_stream_run(spark)
    ).awaitTermination()
    return table.current()


def stream_minute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute prices, materialized by the stream to avoid recomputing per request."""
    ticks = _read_tick_stream(spark, data_dir)
    table = create_table(spark, aggregates.MINUTE_PRICES)
    store = PointStore(spark, new_scratch_path(spark, "points"), MARKET_DATA)
    aggregates.start_minute_prices(
        ticks, store, table, _create_stream_run(spark)
    ).awaitTermination()
    return table.current()


def stream_live_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's ticks into periods in which its live price never went stale."""
    ticks = _read_tick_stream(spark, data_dir)
    table = create_table(spark, aggregates.PERIOD_SEGMENTS)
    aggregates.start_live_periods(
        ticks, table, _create_stream_run(spark)
    ).awaitTermination()
    return merge_daily_periods(table.current())


def stream_sliding_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's price change over two-hour windows that slide every ten minutes."""
    ticks = _read_tick_stream(spark, data_dir)
    table = create_table(spark, aggregates.SLIDING_WINDOWS)
    aggregates.start_sliding_change(
        ticks, table, _create_stream_run(spark)
    ).awaitTermination()
    return aggregates.compute_sliding_changes(table.current())


def stream_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each minute's last prediction with the next minute's closing price."""
    ticks = _read_tick_stream(spark, data_dir)
    table = create_table(spark, predictions.MINUTE_OUTCOMES)
    predictions.start_prediction_outcomes(
        ticks, table, _create_stream_run(spark)
    ).awaitTermination()
    return predictions.compute_prediction_outcomes(table.current())


def stream_saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Fit and save a linear regression per symbol, then use it to score the tick stream.

    Ticks received before ``cutoff`` are used for training; the rest are scored.
    """
    model_path = model_path or new_scratch_path(spark, "price_lines")
    PriceLines.fit(
        filter_received_between(read_ticks(spark, data_dir), end=cutoff)
    ).save(model_path)
    ticks = filter_received_between(_read_tick_stream(spark, data_dir), start=cutoff)
    table = create_table(spark, predictions.MODEL_PREDICTIONS)
    predictions.start_model_scoring(
        ticks, model_path, table, _create_stream_run(spark)
    ).awaitTermination()
    return table.current()
