"""Test the JDBC, Kafka and time-series connectors. All URLs and tokens are fake."""

import io
import json
import uuid
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit

from tapeline.functions.clock import DAY, HOUR
from tapeline.jobs.lake import load_raw_ticks
from tapeline.operators.alerts import match_alerts
from tapeline.operators.candles import market_stats
from tapeline.operators.market import market_summary
from tapeline.operators.messages import serialize_alerts, parse_ticks, serialize_ticks
from tapeline.operators.rules import normalize_rules
from tapeline.operators.ticks import filter_finite_ticks
from tapeline.plans.places import create_table
from tapeline.sources.jdbc import (
    Database,
    JdbcTable,
    get_configured_database,
    embedded_database,
)
from tapeline.sources.specs import RAW_TICKS, STATS, TableSpec
from tapeline.sources.timeseries import MARKET_DATA, InfluxSink, PointStore
from tapeline.sources.topics import (
    FolderTopic,
    from_kafka_rows,
    open_topic,
    to_kafka_rows,
)
from tests.compare import assert_same_rows
from tests.rows import SAMPLE_TRADES, START_MS, at, make_rules, make_ticks, values


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


def make_hourly_stats(spark, prices: dict):
    ticks = make_ticks(
        spark, ((symbol, price, 1.0, 0) for symbol, price in prices.items())
    )
    return market_stats(ticks, {"1h": HOUR})


def test_upsert_matches_exact_key_and_preserves_created_at(spark, database):
    table = JdbcTable(database, STATS)
    assert table.append(make_hourly_stats(spark, {"A": 1.0, "A ": 2.0, "a": 3.0})) == 3
    initial_rows = values(table.read(), "symbol", "created_at")
    for _ in range(2):
        JdbcTable(database, STATS).upsert(
            make_hourly_stats(spark, {"A ": 5.0, "B": 6.0})
        )
    assert values(table.read(), "symbol", "vwap") == [
        ("A", 1),
        ("A ", 5),
        ("B", 6),
        ("a", 3),
    ]
    assert set(initial_rows) < set(values(table.read(), "symbol", "created_at"))
    assert table.read().filter("created_at IS NULL").isEmpty()


@pytest.mark.parametrize("load", [JdbcTable.append, JdbcTable.upsert])
def test_load_deduplicates_rows_from_retried_tasks(spark, database, monkeypatch, load):
    original_insert = Database.insert
    monkeypatch.setattr(
        Database,
        "insert",
        lambda *args: [original_insert(*args), original_insert(*args)],
    )
    table = JdbcTable(database, STATS)
    assert load(table, make_hourly_stats(spark, {"A": 1.0, "B": 2.0})) == 2
    assert values(table.read(), "symbol") == [("A",), ("B",)]


@pytest.mark.parametrize(
    "symbol, complaint", [("A", "duplicate key"), ("L" * 21, "check constr")]
)
def test_database_enforces_key_and_length_constraints(
    spark, database, symbol, complaint
):
    table = JdbcTable(database, STATS)
    table.append(make_hourly_stats(spark, {"A": 1.0}))
    with pytest.raises(Exception, match=complaint):
        table.append(make_hourly_stats(spark, {symbol: 2.0}))


def test_streaming_from_missing_folder_raises(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        FolderTopic(spark, str(tmp_path / "mistyped")).stream()


def test_rules_can_be_read_from_database(spark, database):
    schema = (
        "id int, symbol string, alert_type string, condition string, target_value double, "
        "is_active boolean"
    )
    max_lengths = {"symbol": 20, "alert_type": 20, "condition": 10}
    table = JdbcTable(
        database, TableSpec("user_alerts", schema, ("id",), max_lengths=max_lengths)
    )
    table.append(
        spark.createDataFrame([(9, "AAAUSDT", "PRICE", "DOWN", 90.0, True)], schema)
    )
    fired = match_alerts(
        make_ticks(spark), normalize_rules(database.read("user_alerts", "id"))
    )
    assert values(fired, "alert_id", "seq") == [(9, 3)]


def test_database_uses_session_config_and_omits_credentials_from_repr(spark, configure):
    assert get_configured_database(spark) is None
    configure(
        {
            "spark.tapeline.jdbc.url": "jdbc:x:y",
            "spark.tapeline.jdbc.password": "made-up",
        }
    )
    database = get_configured_database(spark)
    assert (database.url, database.options) == ("jdbc:x:y", {"password": "made-up"})
    assert "made-up" not in repr(database)


def test_ticks_round_trip_through_kafka_rows(spark):
    ticks = make_ticks(spark).withColumn("received_at", lit(at(0)))
    kafka_rows = to_kafka_rows(serialize_ticks(ticks)).withColumns(
        {"partition": lit(2), "offset": crc32("value"), "timestamp": lit(at(0))}
    )
    assert_same_rows(parse_ticks(from_kafka_rows(kafka_rows)), ticks)

    headerless_records = from_kafka_rows(
        kafka_rows.withColumn("headers", F.slice("headers", 1, 0))
    )
    seq_numbers = [seq for _, seq in values(headerless_records, "log_offset", "seq")]
    assert seq_numbers == sorted(set(seq_numbers))


def test_records_with_same_seq_from_two_producers_are_both_loaded(spark):
    ticks = make_ticks(spark, [("A", 1.0, 1.0, 0), ("B", 2.0, 1.0, 0)]).withColumn(
        "seq", lit(7)
    )
    kafka_rows = to_kafka_rows(serialize_ticks(ticks)).withColumns(
        {"partition": lit(0), "offset": crc32("value"), "timestamp": lit(at(0))}
    )
    mock_spark = Mock(
        **{
            "read.format.return_value.options.return_value.load.return_value": kafka_rows
        }
    )
    records = open_topic(mock_spark, "kafka://a:9092/prices").read()
    raw_table = create_table(spark, RAW_TICKS)
    assert [
        load_raw_ticks(batch, raw_table)
        for batch in (records.limit(1), records, records)
    ] == [1, 1, 0]
    assert values(raw_table.read(), "seq", "symbol") == [(7, "A"), (7, "B")]


def test_open_topic_parses_folder_and_kafka_urls(spark):
    assert open_topic(spark, "s3a://bucket/log") == FolderTopic(
        spark, "s3a://bucket/log"
    )
    topic = open_topic(spark, "kafka://a:9092,b:9092/prices?minPartitions=64")
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "prices",
        "includeHeaders": "true",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }
    assert topic.read_options(since=at(0))["startingTimestamp"] == str(START_MS)
    assert int(topic.stream_options()["maxOffsetsPerTrigger"]) > 0


def test_alert_message_contains_only_non_null_fields(spark):
    rules = make_rules(spark, [("BBBUSDT", "PRICE", "DOWN", 45.0, True)])
    (message,) = serialize_alerts(match_alerts(make_ticks(spark), rules)).collect()
    assert message.key == "1"
    assert json.loads(message.payload) == {
        "alert_id": 1,
        "user_id": 1,
        "symbol": "BBBUSDT",
        "alert_type": "PRICE",
        "alert_condition": "DOWN",
        "target_value": 45,
        "is_active": True,
        "created_at": "2024-01-01T00:00:00.000Z",
        "seq": 8,
        "price": 40,
        "timestamp": START_MS + 120_000,
        "received_at": "2024-01-01T00:02:00.000Z",
    }


def test_serving_queries_run_on_point_store(spark, tmp_path):
    ticks = make_ticks(spark, [*SAMPLE_TRADES, ("AAAUSDT", 1.0, 1.0, -DAY)])
    store = PointStore(spark, str(tmp_path), MARKET_DATA)
    store.append_batch(filter_finite_ticks(ticks).filter("seq > 4"), 0)
    store.append_batch(filter_finite_ticks(ticks).filter("seq <= 4"), 1)
    points = store.read_range(at(2 * HOUR), 2 * HOUR)
    assert_same_rows(
        market_summary(points, at(2 * HOUR)), market_summary(ticks, at(2 * HOUR))
    )
    assert {path.split("/")[-2] for path in points.inputFiles()} == {
        "event_date=2024-01-01"
    }


def test_points_are_posted_as_line_protocol(spark, tmp_path):
    def record_request(request, timeout):
        request_fields = [
            request.full_url,
            request.get_header("Authorization"),
            request.data.decode(),
        ]
        (tmp_path / uuid.uuid4().hex).write_text(json.dumps(request_fields))
        return io.BytesIO()

    trades = [
        ("A", 1.0, 1.0, 0),
        ("A", 2.0, 3.0, 0),
        ("B ,=", 1e-5, None, 1),
        ("", 4.0, 1.0, 2),
    ]
    sink = InfluxSink(
        "http://store/", "my org", "prices", "made-up", send=record_request
    )
    microsecond_ticks = make_ticks(spark).withColumn("event_ms", col("event_ms") * 1000)
    assert sink.append_batch(make_ticks(spark, trades).union(microsecond_ticks), 0) == 3
    urls, tokens, bodies = zip(
        *(json.loads(file.read_text()) for file in tmp_path.iterdir())
    )
    assert set(urls) == {
        "http://store/api/v2/write?org=my+org&bucket=prices&precision=ms"
    }
    assert set(tokens) == {"Token made-up"}
    assert sorted("\n".join(bodies).splitlines()) == [
        f"market_data price=4.0,volume=1.0 {START_MS + 2}",
        f"market_data,symbol=A price=2.0,volume=3.0 {START_MS}",
        rf"market_data,symbol=B\ \,\= price=1.0E-5 {START_MS + 1}",
    ]

    def fail_request(request, timeout):
        raise OSError("refused")

    with pytest.raises(Exception, match="refused"):
        replace(sink, send=fail_request).append_batch(make_ticks(spark, trades), 1)
