"""Test the jobs end to end through the CLI, from captured feed frames to serving tables."""

import pytest

from tapeline.cli import main
from tapeline.models.lines import LINE_SCHEMA, PriceLines
from tapeline.operators.alerts import match_alerts
from tapeline.operators.candles import to_candles, ohlcv_candles
from tapeline.operators.messages import parse_ticks
from tapeline.operators.prices import price_history
from tapeline.plans.defaults import AS_OF
from tapeline.plans.places import read_rules
from tapeline.sources.jdbc import embedded_database
from tapeline.sources.topics import FolderTopic
from tapeline.streaming.aggregates import LIVE_CANDLES
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def log(spark, awkward_dir, tmp_path_factory):
    feed_dir = tmp_path_factory.mktemp("feed")
    main(
        [
            "feed",
            f"--frames={awkward_dir}/feed_frames.parquet",
            f"--watch-list={awkward_dir}/watch_list.parquet",
            f"--log={feed_dir}/log",
            f"--checkpoint={feed_dir}/progress",
        ]
    )
    return FolderTopic(spark, f"{feed_dir}/log")


@pytest.fixture
def stream(spark, log, tmp_path):
    def run_and_read_output(command, *options):
        path_args = [
            f"--log={log.path}",
            f"--checkpoint={tmp_path}/progress",
            f"--out={tmp_path}/out",
        ]
        main([command, *path_args, *options])
        return spark.read.parquet(f"{tmp_path}/out")

    return run_and_read_output


def test_batch(spark, log, tmp_path):
    main(["batch", "--mode=batch", f"--log={log.path}", f"--lake={tmp_path}"])
    actual = spark.read.parquet(f"{tmp_path}/serving/ohlcv_candles").drop("event_date")
    assert_same_rows(actual, ohlcv_candles(parse_ticks(log.read())))


def test_live_candles(stream, log):
    candles = to_candles(LIVE_CANDLES.fold(stream("live-candles")))
    assert_same_rows(candles, ohlcv_candles(parse_ticks(log.read())))


def test_serves_one_symbol_from_compacted_store_with_saved_model(
    spark, stream, log, tmp_path
):
    stream("market-data")
    doubling_model = PriceLines(
        spark.createDataFrame([("AAAUSDT", 1, 0.0, 2.0)], LINE_SCHEMA)
    )
    doubling_model.save(f"{tmp_path}/model")
    store_arg = f"--store={tmp_path}/out"
    model_arg = f"--model={tmp_path}/model"
    out_path = f"{tmp_path}/answer"
    main(["compact", store_arg])
    main(
        [
            "serve",
            "history",
            store_arg,
            model_arg,
            "--symbol=aaausdt",
            f"--as-of={AS_OF}",
            f"--out={out_path}",
        ]
    )
    expected = price_history(
        parse_ticks(log.read()), AS_OF, "AAAUSDT", lambda price: 2 * price
    )
    assert_same_rows(spark.read.parquet(out_path), expected)
    assert not expected.isEmpty()


@pytest.mark.parametrize("command", ["market-data", "predict", "latest-prices"])
def test_stores_contain_every_watch_list_symbol(stream, command):
    assert {row.symbol for row in stream(command).collect()} == {
        "AAAUSDT",
        "aaausdt",
        "PEGUSDT",
    }


def test_alert(spark, stream, log, awkward_dir):
    published = stream("alert", f"--rules={awkward_dir}/user_alerts.parquet")
    expected = match_alerts(parse_ticks(log.read()), read_rules(spark, awkward_dir))
    assert published.count() == expected.count() > 0


def test_console_resumes_from_checkpoint(log, tmp_path):
    for _ in range(2):
        main(["console", f"--log={log.path}", f"--checkpoint={tmp_path}"])
    assert [file.name for file in (tmp_path / "commits").glob("[0-9]*")] == ["0"]


def test_created_rule_table_applies_defaults_and_rejects_null_symbol(spark, configure):
    insert_sql = """INSERT INTO "user_alerts" ("id", "symbol", "alert_type", "alert_condition")"""
    with embedded_database(spark) as database:
        configure({"spark.tapeline.jdbc.url": database.url})
        for _ in range(2):
            main(["create-tables"])
        database.execute(f"{insert_sql} VALUES (1, 'A', 'PRICE', 'UP')")
        (rule,) = database.read("user_alerts").collect()
        assert rule.is_active and rule.created_at
        with pytest.raises(Exception, match="NULL"):
            database.execute(f"{insert_sql} VALUES (2, NULL, 'PRICE', 'UP')")


def test_query(spark, market_dir, capsys):
    main(["query", "market_breadth", f"--data={market_dir}"])
    assert "gainers" in capsys.readouterr().out


def test_query_with_symbol_and_as_of_options(spark, market_dir, tmp_path):
    options = [
        f"--data={market_dir}",
        "--symbol=vorqelusdt",
        "--as-of=2025-03-01T09:00",
    ]
    main(["query", "price_history", *options, f"--out={tmp_path}/out"])
    rows = spark.read.parquet(f"{tmp_path}/out").collect()
    assert {row.symbol for row in rows} == {"VORQELUSDT"}
    assert all("07:00:00" < row.time_label <= "09:00:00" for row in rows)
    with pytest.raises(SystemExit, match="takes no symbol"):
        main(["query", "market_breadth", *options])
