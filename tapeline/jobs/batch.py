"""Batch job that loads candles, statistics and profiles into the lake and serving tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, unix_millis, when

from tapeline.functions.clock import (
    MINUTE,
    epoch_ms,
    floor_to,
    from_epoch_ms,
    is_valid_epoch_ms,
)
from tapeline.jobs.lake import Lake, append_new
from tapeline.jobs.serving import ServingTables
from tapeline.operators.candles import STORED_INTERVALS, to_candles, to_stats
from tapeline.operators.messages import parse_ticks
from tapeline.operators.profiles import (
    to_profiles,
    to_trade_summary,
    aggregate_symbol_totals,
    get_top_by_volume,
)
from tapeline.operators.summaries import (
    summarize_by_interval,
    merge_summaries,
    compute_partial_summaries,
    roll_up,
)
from tapeline.operators.ticks import (
    filter_timestamped_ticks,
    filter_traded_since,
    filter_valid_ticks,
)
from tapeline.reporting import log_metrics
from tapeline.sources.parquet import ParquetTable
from tapeline.sources.topics import Topic
from tapeline.workspace import cached, materialize, short_lived

MODES = ("batch", "micro")
LOOKBACK_MINUTES = 120
WIDEST_INTERVAL = max(STORED_INTERVALS, key=STORED_INTERVALS.get)

Writes = dict[str, Callable[[], int]]
LakeWrite = Callable[[ParquetTable, DataFrame], int]


@dataclass(frozen=True)
class BatchReport:
    """Records read, rows written per table, and top symbols by volume in the recomputed range."""

    rows_read: int
    rows_written: Mapping[str, int]
    top_symbols: list[Row]


def run_batch(
    price_log: Topic,
    lake: Lake,
    serving: ServingTables,
    mode: str = "micro",
    as_of: datetime | None = None,
    lookback_minutes: int = LOOKBACK_MINUTES,
) -> BatchReport:
    """Run a full rebuild (mode 'batch') or an incremental refresh of recent buckets (mode 'micro').

    Only records received before ``as_of`` are processed. If it is omitted, a rebuild reads the
    entire log and a refresh uses the current time. The job is idempotent: rerunning it after
    success or failure produces the same rows.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    with short_lived(price_log.spark):
        if mode == "batch":
            report = rebuild(price_log, lake, serving, as_of)
        else:
            as_of = as_of or datetime.now(timezone.utc)
            report = refresh(price_log, lake, serving, as_of, lookback_minutes)
    log_metrics(f"{mode} run", rows_read=report.rows_read, **report.rows_written)
    return report


def log_top_symbols(summary: DataFrame) -> list[Row]:
    """Log and return the top rows by volume of a ``summarize_trades`` result, in rank order.

    Timestamps are cast to strings because a bad clock can produce a year outside Python's
    datetime range.
    """
    string_casts = {
        name: col(name).cast("string") for name in ("earliest_record", "latest_record")
    }
    top_symbols = get_top_by_volume(summary).withColumns(string_casts).collect()
    for rank, row in enumerate(top_symbols, 1):
        log_metrics("top volume", rank=rank, **row.asDict())
    return top_symbols


def rebuild(
    price_log: Topic, lake: Lake, serving: ServingTables, as_of: datetime | None = None
) -> BatchReport:
    """Overwrite the lake from the price log and upsert the results into the serving tables.

    The log is parsed once, during the raw load, and the raw ticks are scanned once. If the rebuild
    is interrupted, the next refresh starts from the beginning of the log.
    """
    lake.loaded_until.set(0)
    records = price_log.read(until=as_of)
    observation = Observation()
    max_received_ms = unix_millis(F.max("received_at")).alias("newest_ms")
    observed_records = records.observe(
        observation, count("*").alias("rows"), max_received_ms
    )
    rows_written = {
        "lake_raw": lake.raw.overwrite(
            filter_valid_ticks(parse_ticks(observed_records))
        )
    }
    # Spark may optimize away the observation when the plan produces no rows.
    read_metrics = (
        observation.get
        if rows_written["lake_raw"]
        else {"rows": records.count(), "newest_ms": 0}
    )

    as_of = as_of or from_epoch_ms(read_metrics["newest_ms"])
    hour_bucket = when(
        is_valid_epoch_ms("event_ms"),
        floor_to("event_ms", min(STORED_INTERVALS.values())),
    )
    keys = ("symbol", hour_bucket.alias("bucket_ms"), _arrival_bucket())
    partials = materialize(compute_partial_summaries(lake.raw.read(), *keys))
    summaries = materialize(
        roll_up(partials.filter(isnotnull("bucket_ms")), STORED_INTERVALS)
    )
    totals = materialize(aggregate_symbol_totals(partials))
    rows_written |= _run_concurrently(
        price_log.spark,
        _build_bucket_writes(summaries, lake, serving, ParquetTable.overwrite)
        | _build_profile_writes(to_profiles(totals, as_of), lake, serving)
        | {
            "lake_totals": partial(
                lake.totals.overwrite, _summarize_by_arrival(partials)
            )
        },
    )
    lake.loaded_until.set(epoch_ms(as_of))
    invalid_time_count = (
        partials.filter(isnull("bucket_ms")).agg(F.sum("trade_count")).first()[0]
    )
    log_metrics("ticks in no candle", without_usable_time=invalid_time_count or 0)
    return BatchReport(
        read_metrics["rows"], rows_written, log_top_symbols(to_trade_summary(totals))
    )


def get_refresh_cutoff(as_of: datetime, lookback_minutes: int) -> datetime:
    """Return the lookback start, rounded down to the widest interval so no bucket is split."""
    start_ms = epoch_ms(as_of) - lookback_minutes * MINUTE
    return from_epoch_ms(start_ms - start_ms % STORED_INTERVALS[WIDEST_INTERVAL])


def refresh(
    price_log: Topic,
    lake: Lake,
    serving: ServingTables,
    as_of: datetime,
    lookback_minutes: int = LOOKBACK_MINUTES,
) -> BatchReport:
    """Recompute buckets from the cutoff onward, leaving older buckets unchanged.

    If the last completed run predates the lookback window, the cutoff moves back to that run so
    that missed runs are backfilled. With no completed run, this performs a full rebuild. Buckets
    are computed from the lake, which also contains future-dated ticks that arrived before the
    cutoff. Profiles are computed from the totals by arrival time, so they include late-arriving
    ticks whose candles are already finalized.
    """
    loaded_until = lake.loaded_until.get()
    if loaded_until is None:
        return rebuild(price_log, lake, serving, as_of)
    last_run = from_epoch_ms(loaded_until)
    cutoff = min(
        get_refresh_cutoff(as_of, lookback_minutes), get_refresh_cutoff(last_run, 0)
    )
    with cached(parse_ticks(price_log.read(cutoff, as_of))) as ticks:
        rows_read = ticks.count()
        rows_written = {"lake_raw": append_new(lake.raw, filter_valid_ticks(ticks))}
        recent_ticks = filter_timestamped_ticks(
            filter_traded_since(lake.raw.read_dates_from(cutoff.date()), cutoff)
        )
        summaries = materialize(summarize_by_interval(recent_ticks, STORED_INTERVALS))
        arrival_totals = _summarize_by_arrival(
            compute_partial_summaries(
                filter_valid_ticks(ticks), "symbol", _arrival_bucket()
            )
        )
        rows_written |= _run_concurrently(
            price_log.spark,
            _build_bucket_writes(summaries, lake, serving, ParquetTable.upsert)
            | {"lake_totals": partial(lake.totals.upsert, arrival_totals)},
        )
    profiles = materialize(
        to_profiles(merge_summaries(lake.totals.read(), "symbol"), as_of)
    )
    rows_written |= _run_concurrently(
        price_log.spark, _build_profile_writes(profiles, lake, serving)
    )
    lake.loaded_until.set(epoch_ms(as_of))
    trade_summary = to_trade_summary(
        aggregate_symbol_totals(_filter_widest_interval(summaries))
    )
    return BatchReport(rows_read, rows_written, log_top_symbols(trade_summary))


def _arrival_bucket() -> Column:
    """Return the arrival-time bucket. Cutoffs align with it, so a refresh reads whole buckets."""
    width_ms = STORED_INTERVALS[WIDEST_INTERVAL]
    return floor_to(unix_millis("received_at"), width_ms).alias("arrival_ms")


def _summarize_by_arrival(partials: DataFrame) -> DataFrame:
    keys = ("symbol", "arrival_ms")
    return merge_summaries(
        partials.select(*keys, "last_ms", "last_seq", "close", "volume"), *keys
    )


def _filter_widest_interval(summaries: DataFrame) -> DataFrame:
    return summaries.filter(col("interval") == WIDEST_INTERVAL)


def _build_bucket_writes(
    summaries: DataFrame, lake: Lake, serving: ServingTables, write_fn: LakeWrite
) -> Writes:
    candles = to_candles(summaries)
    stats = to_stats(summaries)
    writes = {
        "candles": partial(serving.candles.upsert, candles),
        "stats": partial(serving.stats.upsert, stats),
    }
    for label in STORED_INTERVALS:
        interval_candles = candles.filter(col("interval") == label)
        interval_stats = stats.filter(col("window_label") == label)
        writes[f"lake_candles_{label}"] = partial(
            write_fn, lake.candles[label], interval_candles
        )
        writes[f"lake_stats_{label}"] = partial(
            write_fn, lake.stats[label], interval_stats
        )
    return writes


def _build_profile_writes(
    profiles: DataFrame, lake: Lake, serving: ServingTables
) -> Writes:
    return {
        "profiles": partial(serving.profiles.upsert, profiles),
        "lake_profiles": partial(lake.profiles.overwrite, profiles),
    }


def _run_concurrently(spark: SparkSession, writes: Writes) -> dict[str, int]:
    """Run independent writes concurrently, since no single write saturates the cluster."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(write))
            for name, write in writes.items()
        }
    return {name: future.result() for name, future in futures.items()}
