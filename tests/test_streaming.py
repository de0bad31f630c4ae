"""Tests for streaming queries, including restarts and crash recovery."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tapeline.functions.clock import HOUR, MINUTE
from tapeline.operators.messages import parse_alerts, serialize_ticks
from tapeline.plans import streams, streams_sql
from tapeline.plans.catalog import PLANS, get_reference_sql
from tapeline.plans.places import create_table
from tapeline.sources.files import Mark
from tapeline.sources.specs import STREAMED_TICKS
from tapeline.sources.tables import SCHEMAS, stream_table
from tapeline.sources.topics import FolderTopic
from tapeline.streaming import aggregates, alerts, ingest
from tapeline.streaming.replay import replay_alerts
from tapeline.streaming.run import StreamRun
from tests.awkward import write_table
from tests.compare import assert_matches_sql
from tests.rows import START_MS, at, make_rules, make_ticks, make_tick_rows, values

REPLAY_PLANS = ("stream_alerts_with_rule_edits", "point_store_compaction")
RESUMABLE_PLANS = [
    name
    for name, plan in PLANS.items()
    if plan.__module__ == streams.__name__
    and get_reference_sql(name)
    and name not in REPLAY_PLANS
]


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "progress"))


@pytest.fixture
def topic(spark, tmp_path):
    return lambda name: FolderTopic(spark, str(tmp_path / name))


@pytest.fixture
def crash_in_second_batch(configure, monkeypatch):
    """Fail a stream once between write and commit, then restart it. Return the processed batch IDs."""
    original_for_each_batch = StreamRun.for_each_batch
    batch_ids = []

    def crash_then_restart(self, job, rows, handle, *options):
        def handle_and_crash_once(batch, batch_id):
            metrics = handle(batch, batch_id)
            batch_ids.append(batch_id)
            if batch_ids == [0, 1]:
                raise ConnectionError("crashed after writing")
            return metrics

        with pytest.raises(StreamingQueryException, match="crashed after writing"):
            original_for_each_batch(
                self, job, rows, handle_and_crash_once, *options
            ).awaitTermination()
        return original_for_each_batch(self, job, rows, handle_and_crash_once, *options)

    configure({"spark.tapeline.filesPerBatch": 1})
    monkeypatch.setattr(StreamRun, "for_each_batch", crash_then_restart)
    return batch_ids


@pytest.mark.parametrize("name", RESUMABLE_PLANS)
def test_plan_matches_sql_after_crash_recovery(
    spark, awkward_dir, crash_in_second_batch, name
):
    assert_matches_sql(
        PLANS[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
    )
    assert crash_in_second_batch == [0, 1, 1, 2]


def test_closed_windows_are_correct_after_crash_recovery(
    spark, tmp_path, crash_in_second_batch
):
    trades = [("A", 1.0, 1.0, step * 40 * MINUTE) for step in range(9)]
    write_table(tmp_path, "ticks", make_tick_rows(trades), files=3)
    closed_windows = streams.stream_closed_window_stats(spark, str(tmp_path))
    expected = [(hour * HOUR, count) for hour, count in enumerate([2, 1, 2, 1, 2])]
    assert values(closed_windows, "window_start", "trade_count") == expected


def test_messages_are_consumed_once_after_commit_marker_failure(
    spark, topic, run, monkeypatch
):
    tick_topic = topic("log")
    table = create_table(spark, STREAMED_TICKS)
    ticks = make_ticks(spark)
    original_set = Mark.set

    def fail_on_first_commit(marker, number):
        if number == 0:
            raise ConnectionError("crashed before the receipt")
        original_set(marker, number)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Mark, "set", fail_on_first_commit)
        tick_topic.append_batch(serialize_ticks(ticks), 0)
    ingest.start_tick_parser(tick_topic.stream(), run, table).awaitTermination()
    tick_topic.append_batch(serialize_ticks(ticks), 0)
    ingest.start_tick_parser(tick_topic.stream(), run, table).awaitTermination()
    assert values(table.current(), "seq") == values(ticks, "seq")


def test_batch_writes_only_affected_keys(spark, run, tmp_path):
    table = create_table(spark, aggregates.LIVE_CANDLES)
    row_counts = []
    history = [(f"S{n % 50}", 1.0, 1.0, n * MINUTE) for n in range(1000)]
    for rows in (make_tick_rows(history), make_tick_rows([("S0", 9.0, 1.0, 5)], 2000)):
        existing_files = list(Path(table.path).rglob("*.parquet"))
        write_table(tmp_path, "ticks", rows)
        ticks = stream_table(spark, str(tmp_path), "ticks")
        aggregates.start_candles(ticks, table, run).awaitTermination()
        row_counts.append(table.read().count())
    assert row_counts[1] - row_counts[0] == 2
    assert all(file.exists() for file in existing_files)
    assert table.current().count() == row_counts[0]


def test_micro_batches_of_unordered_files_follow_arrival_order(
    spark, tmp_path, configure
):
    duplicates = [(seq, "A", 1.0, 1.0, START_MS, at(-seq)) for seq in (1, 2, 3)]
    write_table(tmp_path, "ticks", duplicates, files=3)
    configure({"spark.tapeline.filesPerBatch": 1})
    assert values(streams.stream_resend_dedup(spark, str(tmp_path)), "seq") == [(3,)]


def test_alert_stream_leaves_no_intermediate_files(spark, topic, run):
    tick_topic = topic("log")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    tick_topic.append_batch(serialize_ticks(make_ticks(spark)), 0)
    rules = make_rules(spark, [("AAAUSDT", "PRICE", "DOWN", 90.0, True)])
    paths_before = set(checkpoint_dir.glob("*/*"))
    alerts.start_alerts(
        tick_topic.stream(), lambda: rules, topic("alerts"), run
    ).awaitTermination()
    assert set(checkpoint_dir.glob("*/*")) <= paths_before


def test_table_rejects_stream_with_different_checkpoint(spark, awkward_dir, tmp_path):
    ticks = stream_table(spark, awkward_dir, "ticks")
    table = create_table(spark, aggregates.LIVE_CANDLES)
    aggregates.start_candles(
        ticks, table, StreamRun(f"{tmp_path}/first")
    ).awaitTermination()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        aggregates.start_candles(
            ticks, table, StreamRun(f"{tmp_path}/second")
        ).awaitTermination()


def test_latest_price_ignores_future_tick_beyond_clock_skew_limit(spark, topic, run):
    rows = [
        (1, "A", 1.0, 1.0, START_MS + 9 * HOUR, at(0)),
        (2, "A", 2.0, 1.0, START_MS, at(0)),
    ]
    tick_topic = topic("log")
    table = create_table(spark, aggregates.LATEST_PRICES)
    tick_topic.append_batch(
        serialize_ticks(spark.createDataFrame(rows, SCHEMAS["ticks"])), 0
    )
    aggregates.start_latest_prices(
        tick_topic.stream(), table, run, MINUTE
    ).awaitTermination()
    assert values(table.read(), "price") == [(2,)]


def test_rule_edit_applies_from_next_batch(spark, topic, run, reports):
    tick_topic = topic("log")
    alert_topic = topic("alerts")
    ticks = make_ticks(spark)
    rules = [("AAAUSDT", "PRICE", "DOWN", 90.0, True)]
    tick_topic.append_batch(serialize_ticks(ticks.filter("seq <= 3")), 0)
    query = alerts.start_alerts(
        tick_topic.stream(),
        lambda: make_rules(spark, rules),
        alert_topic,
        replace(run, every="0 seconds"),
    )
    try:
        query.processAllAvailable()
        rules.append(("AAAUSDT", "PRICE", "UP", 110.0, True))
        tick_topic.append_batch(serialize_ticks(ticks.filter("seq > 3")), 1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(parse_alerts(alert_topic.messages()), "alert_id", "seq") == [
        (1, 3),
        (2, 6),
    ]
    assert reports("alerts") == [{"batch": 0, "alerts": 1}, {"batch": 1, "alerts": 1}]


def test_replay_applies_rule_edits_at_each_refresh_time(spark, topic):
    archive_topic = topic("archive")
    alert_topic = topic("alerts")
    ticks = make_ticks(spark, (("A", 5.0, 1.0, hour * HOUR) for hour in range(4)))
    archive_topic.append_batch(serialize_ticks(ticks), 0)
    rules = make_rules(spark, [("A", "PRICE", "UP", 1.0, True)])
    edit_rows = [
        (1, 2, "INSERT", at(MINUTE), 1, "A", "PRICE", "DOWN", 9.0, True),
        (2, 1, "DELETE", at(HOUR), *[None] * 6),
    ]
    edits = spark.createDataFrame(edit_rows, SCHEMAS["alert_edits"])
    replay_alerts(archive_topic, rules, edits, [at(HOUR), at(3 * HOUR)], alert_topic)
    fired = values(parse_alerts(alert_topic.messages()), "alert_id", "seq")
    assert fired == [(1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (2, 4)]


def test_unreadable_rules_fail_stream_without_losing_alerts(
    spark, topic, run, tmp_path
):
    tick_topic = topic("log")
    alert_topic = topic("alerts")
    rules_path = str(tmp_path / "rules")
    tick_topic.append_batch(serialize_ticks(make_ticks(spark)), 0)

    def run_query():
        query = alerts.start_alerts(
            tick_topic.stream(),
            lambda: spark.read.parquet(rules_path),
            alert_topic,
            run,
        )
        query.awaitTermination()

    with pytest.raises(StreamingQueryException, match="PATH_NOT_FOUND"):
        run_query()
    make_rules(spark, [("AAAUSDT", "PRICE", "DOWN", 90.0, True)]).write.parquet(
        rules_path
    )
    run_query()
    assert values(alert_topic.messages(), "key", "seq") == [("1", 3)]


def test_one_shot_alert_fires_and_is_forwarded_once_across_restarts(
    spark, topic, run, tmp_path
):
    outbox = topic("outbox")
    forwarded_topic = topic("forwarded")
    rules = make_rules(
        spark, (("A", "PRICE", "UP", target, True) for target in (5.0, 8.0))
    )
    for seq, price in enumerate([6.0, 9.0, 10.0], 1):
        write_table(tmp_path, "ticks", make_tick_rows([("A", price, 1.0, seq)], seq))
        ticks = stream_table(spark, str(tmp_path), "ticks")
        query = alerts.start_one_shot_alerts(
            ticks, lambda: rules, outbox, run, forwarded_topic
        )
        query.awaitTermination()
    received = parse_alerts(forwarded_topic.messages())
    assert values(received, "message_key", "price") == [("1", 6), ("2", 9)]


def test_closed_window_is_emitted_once_and_ignores_late_data(spark, run, tmp_path):
    table = create_table(spark, aggregates.CLOSED_WINDOWS)

    def ingest_and_read_windows(rows):
        write_table(tmp_path, "ticks", rows)
        ticks = stream_table(spark, str(tmp_path), "ticks")
        aggregates.start_closed_windows(ticks, table, run).awaitTermination()
        return values(
            table.read_or_empty(), "window_start", "trade_count", "max_price", "vwap"
        )

    future_row = (9, "A", 99.0, 1.0, START_MS + 9 * HOUR, at(0))
    initial_rows = make_tick_rows(
        [("A", 1.0, 1.0, 0), ("A", 5.0, None, 70 * MINUTE - 1)]
    )
    assert ingest_and_read_windows([*initial_rows, future_row]) == []
    on_time_rows = make_tick_rows(
        [("A", 3.0, 3.0, HOUR - 1), ("A", 6.0, 0.0, 70 * MINUTE)], 3
    )
    assert ingest_and_read_windows(on_time_rows) == [(0, 2, 3, 2.5)]
    late_rows = make_tick_rows([("A", 50.0, 1.0, MINUTE), ("A", 7.0, 1.0, 3 * HOUR)], 5)
    assert ingest_and_read_windows(late_rows) == [(0, 2, 3, 2.5), (HOUR, 2, 6, None)]


def test_closed_windows_include_all_backlog_ticks(spark, market_dir):
    closed_windows = streams.stream_closed_window_stats(spark, market_dir)
    assert_matches_sql(
        closed_windows, streams_sql.BACKLOG_CLOSED_WINDOW_STATS, market_dir
    )


def test_invalid_frames_are_reported(spark, awkward_dir, reports):
    published_count = streams.ingest_trade_feed(spark, awkward_dir).count()
    (report,) = reports("feed ingest")
    assert 0 < report["published"] == published_count < report["ok"]
    assert {"malformed", "no_data", "bad_price", "bad_volume"} < set(report)
