"""The command line: one subcommand per job."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapeline.jobs.batch import LOOKBACK_MINUTES, MODES, run_batch
from tapeline.jobs.lake import Lake
from tapeline.jobs.serving import ServingTables
from tapeline.models.lines import PriceLines
from tapeline.operators import market, prices
from tapeline.operators.messages import parse_ticks
from tapeline.operators.ticks import filter_by_symbol
from tapeline.plans.catalog import PLANS
from tapeline.reporting import log
from tapeline.session import build_session
from tapeline.sources.batched import BatchedTable
from tapeline.sources.jdbc import SETTINGS_PREFIX, JdbcTable, get_configured_database
from tapeline.sources.parquet import ParquetTable
from tapeline.sources.specs import CANDLES, PROFILES, STATS, USER_ALERTS
from tapeline.sources.tables import SCHEMAS, stream_files
from tapeline.sources.timeseries import (
    MARKET_DATA,
    PREDICTIONS,
    InfluxSink,
    Measurement,
    PointStore,
)
from tapeline.sources.topics import open_topic
from tapeline.streaming import aggregates, alerts, ingest, predictions
from tapeline.streaming.run import Sink, StreamRun

TOPIC_HELP = "a folder of Parquet records, or kafka://host:port/topic"
MEASUREMENTS = {
    measurement.name: measurement for measurement in (MARKET_DATA, PREDICTIONS)
}


def batch(spark: SparkSession, args: Namespace) -> None:
    """Rebuild or refresh candles, statistics and profiles from the price log."""
    database = get_configured_database(spark)
    if database:
        serving = ServingTables.in_database(database, f"{args.lake}/refused")
    else:
        serving = ServingTables.in_parquet(spark, f"{args.lake}/serving")
    price_log = open_topic(spark, args.log)
    lake = Lake(spark, args.lake)
    run_batch(price_log, lake, serving, args.mode, args.as_of, args.lookback_minutes)


def create_tables(spark: SparkSession, args: Namespace) -> None:
    """Create the serving tables and the rule table in the database, where they are absent."""
    database = get_configured_database(spark)
    if database is None:
        raise SystemExit(f"set {SETTINGS_PREFIX}url first")
    for spec in (CANDLES, STATS, PROFILES, USER_ALERTS):
        JdbcTable(database, spec)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made queries on a folder of tables."""
    plan = PLANS[args.name]
    given = {
        name: vars(args)[name]
        for name in ("symbol", "as_of")
        if vars(args)[name] is not None
    }
    if unknown := given.keys() - inspect.signature(plan).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unknown))}")
    _write_or_show(plan(spark, args.data, **given), args)


def serve(spark: SparkSession, args: Namespace) -> None:
    """Answer a dashboard request from the points that market-data has stored."""
    as_of = args.as_of or datetime.now(timezone.utc)
    reach_ms = (
        prices.MAX_PRICE_AGE_MS if args.endpoint == "live" else prices.HISTORY_WINDOW_MS
    )
    stored = _open_point_store(spark, args, MARKET_DATA).read_range(as_of, reach_ms)
    points = filter_by_symbol(stored, args.symbol)
    model = PriceLines.load(spark, args.model) if args.model else prices.unchanged_price
    if args.endpoint == "summary":
        _write_or_show(market.market_summary(points, as_of), args)
    else:
        answer = (
            prices.latest_prices if args.endpoint == "live" else prices.price_history
        )
        _write_or_show(answer(points, as_of, model=model), args)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge a point store's batch files and discard overwritten points. Stop its stream first."""
    _open_point_store(spark, args, MEASUREMENTS[args.measurement]).compact()


def feed(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish the watched pairs' trades from captured exchange frames to the price log."""
    frames = stream_files(spark, args.frames, SCHEMAS["feed_frames"])
    watch_list = spark.read.parquet(args.watch_list)
    return ingest.start_feed_ingest(
        frames, watch_list, open_topic(spark, args.log), _build_stream_run(args)
    )


def console(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Show the price log as typed ticks."""
    return ingest.start_tick_parser(
        _read_log_stream(spark, args), _build_stream_run(args)
    )


def market_data(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Store every tick as a time-series point."""
    sink = _build_point_sink(spark, args, MARKET_DATA)
    return ingest.start_market_data(
        _read_log_stream(spark, args), sink, _build_stream_run(args)
    )


def predict(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Store a predicted price, trend and confidence for every tick."""
    sink = _build_point_sink(spark, args, PREDICTIONS)
    return predictions.start_predictions(
        _read_log_stream(spark, args), sink, _build_stream_run(args)
    )


def alert(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish a message whenever a tick meets a user's rule."""

    def load_rules() -> DataFrame:
        database = get_configured_database(spark)
        if database is None:
            return spark.read.parquet(args.rules)
        key = "id" if "id" in database.read(args.rules).columns else "alert_id"
        return database.read(args.rules, split_by=key)

    topic = open_topic(spark, args.out)
    return alerts.start_alerts(
        _read_log_stream(spark, args), load_rules, topic, _build_stream_run(args)
    )


def latest_prices(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep a table of each symbol's newest price, ignoring postdated ticks."""
    records = _read_log_stream(spark, args)
    table = ParquetTable(spark, args.out, aggregates.LATEST_PRICES)
    return aggregates.start_latest_prices(
        records, table, _build_stream_run(args), aggregates.MAX_CLOCK_SKEW_MS
    )


def live_candles(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep a table of hourly and four-hour candles, corrected for late ticks."""
    table = BatchedTable(spark, args.out, aggregates.LIVE_CANDLES)
    return aggregates.start_candles(
        parse_ticks(_read_log_stream(spark, args)), table, _build_stream_run(args)
    )


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def _open_point_store(
    spark: SparkSession, args: Namespace, measurement: Measurement
) -> PointStore:
    store = PointStore(spark, args.store, measurement)
    if not store.table.exists():
        raise SystemExit(f"{args.store} holds no {measurement.name}")
    return store


def _read_log_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_topic(spark, args.log).stream()


def _build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.every)


def _build_point_sink(
    spark: SparkSession, args: Namespace, measurement: Measurement
) -> Sink:
    if args.out.startswith(("http://", "https://")):
        return InfluxSink(
            args.out, args.org, args.bucket, os.environ["INFLUX_TOKEN"], measurement
        )
    return PointStore(spark, args.out, measurement)


def build_parser() -> ArgumentParser:
    """The parser. Every subcommand sets ``job`` to the function of the same name."""
    parser = ArgumentParser(
        prog="tapeline",
        description="Market-tick analytics on Spark.",
        epilog=f"Set {SETTINGS_PREFIX}url to keep the serving tables and rules in a database.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job) -> ArgumentParser:
        options = commands.add_parser(job.__name__.replace("_", "-"), help=job.__doc__)
        options.set_defaults(job=job)
        return options

    def stream_command(job) -> ArgumentParser:
        options = command(job)
        options.add_argument(
            "--log", required=True, help=f"the price log: {TOPIC_HELP}"
        )
        options.add_argument(
            "--checkpoint", required=True, help="where progress is kept"
        )
        options.add_argument(
            "--every", help="such as '2 seconds'; by default, catch up and stop"
        )
        return options

    def question_command(job) -> ArgumentParser:
        options = command(job)
        options.add_argument("--symbol", help="one symbol, in any case; by default all")
        options.add_argument(
            "--as-of", type=datetime.fromisoformat, help="ISO time, default UTC"
        )
        options.add_argument(
            "--out", help="a new Parquet folder; by default some rows are shown"
        )
        return options

    options = command(batch)
    options.add_argument("--log", required=True, help=f"the price log: {TOPIC_HELP}")
    options.add_argument("--lake", required=True, help="the root folder of the lake")
    options.add_argument("--mode", choices=MODES, default="micro")
    options.add_argument(
        "--as-of", type=datetime.fromisoformat, help="ISO time, UTC by default"
    )
    options.add_argument("--lookback-minutes", type=int, default=LOOKBACK_MINUTES)

    command(create_tables)

    options = question_command(query)
    options.add_argument(
        "name", choices=sorted(PLANS), metavar="name", help="one of %(choices)s"
    )
    options.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )

    options = question_command(serve)
    options.add_argument("endpoint", choices=("summary", "history", "live"))
    options.add_argument(
        "--store", required=True, help="the folder that market-data wrote to"
    )
    options.add_argument(
        "--model", help="saved price lines; by default no change is predicted"
    )

    options = command(compact)
    options.add_argument(
        "--store", required=True, help="the folder of market-data or predict"
    )
    options.add_argument(
        "--measurement", choices=MEASUREMENTS, default=MARKET_DATA.name
    )

    options = stream_command(feed)
    options.add_argument(
        "--frames", required=True, help="the folder in which frames are captured"
    )
    options.add_argument(
        "--watch-list", required=True, help="a Parquet table of pair_name"
    )

    stream_command(console)

    for job in (market_data, predict):
        options = stream_command(job)
        options.add_argument(
            "--out", required=True, help="a folder, or the URL of an InfluxDB"
        )
        options.add_argument(
            "--org", help="the InfluxDB organisation; the token is INFLUX_TOKEN"
        )
        options.add_argument("--bucket", help="the InfluxDB bucket")

    options = stream_command(alert)
    options.add_argument(
        "--rules", required=True, help="a database table, else a Parquet table"
    )
    options.add_argument("--out", required=True, help=f"the alert topic: {TOPIC_HELP}")

    for job in (latest_prices, live_candles):
        stream_command(job).add_argument(
            "--out", required=True, help="the table's folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name, and wait for it to end."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    stream = args.job(build_session(f"tapeline {args.job.__name__}"), args)
    if stream is not None:
        stream.awaitTermination()
