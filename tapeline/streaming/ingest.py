"""Trade ingestion: exchange frames to the price log, and the price log to ticks and points."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from tapeline.operators.lookup import LookupTable
from tapeline.operators.messages import decode_frames, parse_ticks, serialize_ticks
from tapeline.operators.ticks import filter_finite_ticks, filter_by_watch_list
from tapeline.sources.batched import BatchedTable
from tapeline.sources.specs import RAW_TICKS
from tapeline.streaming.run import Sink, StreamRun
from tapeline.workspace import cached

CLEAN_TICKS = replace(RAW_TICKS, name="clean_ticks", batched=True)
TRADE_KEY_COLUMNS = ("symbol", "event_ms", "price", "volume")


def start_feed_ingest(
    frames: DataFrame, watch_list: DataFrame, price_log: Sink, run: StreamRun
) -> StreamingQuery:
    """Publish trades for watch-listed pairs as ticks, and log frame counts by outcome per batch."""

    def publish_batch(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        with cached(batch_df):
            trades = filter_by_watch_list(
                batch_df.filter(col("outcome") == "ok"), watch_list
            )
            messages = serialize_ticks(trades.withColumnRenamed("frame_no", "seq"))
            published_count = price_log.append_batch(messages, batch_id)
            return {
                "published": published_count,
                **dict(batch_df.groupBy("outcome").count().collect()),
            }

    return run.for_each_batch("feed ingest", decode_frames(frames), publish_batch)


def start_tick_parser(
    records: DataFrame, run: StreamRun, sink: Sink | None = None
) -> StreamingQuery:
    """Parse every price-log record, valid or not, and write to ``sink`` (default: the console)."""
    ticks = parse_ticks(records)
    if sink is None:
        return run.start(
            ticks.writeStream.format("console").option("truncate", "false")
        )
    return run.append_to("tick parser", ticks, sink)


def start_market_data(
    records: DataFrame, store: Sink, run: StreamRun
) -> StreamingQuery:
    """Store each usable record as a ``MARKET_DATA`` point at its event time, however late it is."""
    return run.append_to(
        "market data", filter_finite_ticks(parse_ticks(records)), store
    )


def start_tick_deduplication(
    ticks: DataFrame, table: BatchedTable, run: StreamRun
) -> StreamingQuery:
    """Deduplicate ticks into a ``CLEAN_TICKS`` table, keeping the first arrival of each trade.

    Ticks have no trade ID, so they are deduplicated on ``TRADE_KEY_COLUMNS``. A duplicate has the
    same event time as its original, so an anti-join against the stored ticks for that minute
    catches it after any delay, and the job needs no streaming state that would have to expire.
    """

    def append_new_trades(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        first_arrival = F.min(struct("received_at", "seq")).alias("arrival")
        trades = (
            batch_df.groupBy(*TRADE_KEY_COLUMNS)
            .agg(first_arrival)
            .select(*TRADE_KEY_COLUMNS, "arrival.*")
        )
        if not table.exists():
            return {"trades": table.append_batch(trades, batch_id)}
        with cached(trades):
            stored_ticks = table.read_around(trades)
            event_time_lookup = LookupTable(
                trades.select(*TRADE_KEY_COLUMNS[:2]).distinct(), TRADE_KEY_COLUMNS[:2]
            )
            existing_keys = event_time_lookup.join(
                stored_ticks, "seq", "left_semi"
            ).select(struct(*TRADE_KEY_COLUMNS).alias("seen"))
            new_trades = trades.join(
                existing_keys, struct(*TRADE_KEY_COLUMNS) == col("seen"), "left_anti"
            )
            return {"trades": table.append_batch(new_trades, batch_id)}

    return run.for_each_batch(
        "resend filter", filter_finite_ticks(ticks, any_clock=True), append_new_trades
    )
