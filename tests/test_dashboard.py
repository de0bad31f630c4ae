"""Tests for dashboard queries with non-default parameters."""

import pandas as pd
import pytest
from pyspark.sql.functions import pandas_udf

from tapeline.functions.clock import HOUR, MINUTE, SECOND
from tapeline.operators import charts, market, prices
from tapeline.plans import dashboard
from tests.rows import START_MS, at, make_ticks, values


@pytest.fixture(scope="module")
def summary(spark):
    return market.market_summary(make_ticks(spark), at(2 * HOUR)).cache()


def test_summary_uses_first_minute_close_as_baseline(summary):
    assert values(
        summary, "name", "symbol", "current_price", "price_change_pct", "sparkline"
    ) == [
        ("AAA", "aaausdt", 120, pytest.approx(100 / 11), [110, 90, 105, 120]),
        ("BBB", "bbbusdt", 40, -20, [50, 40]),
        ("TINY", "tinyusdt", 0, 0, [0.00001]),
        ("ZERO", "zerousdt", 2, 0, [0, 2]),
    ]
    assert values(market.market_breadth(summary)) == [
        (4, 1, 1, pytest.approx(-30 / 11))
    ]


@pytest.mark.parametrize(
    "options, names",
    [
        ({}, ["AAA", "BBB", "TINY", "ZERO"]),
        ({"search": "Ero"}, ["ZERO"]),
        ({"search": ".*"}, []),
        ({"sort_by": "price", "descending": True}, ["AAA", "BBB", "ZERO", "TINY"]),
        ({"sort_by": "change", "page": 1, "page_size": 2}, ["ZERO", "AAA"]),
        ({"page": 1}, []),
    ],
)
def test_summary_page_filters_sorts_and_paginates(summary, options, names):
    assert [
        row.name for row in market.get_summary_page(summary, **options).collect()
    ] == names


def test_price_history_for_one_symbol_with_custom_model(spark):
    @pandas_udf("double")
    def predict_price(price: pd.Series) -> pd.Series:
        return price * 4 / 3

    history = prices.price_history(
        make_ticks(spark), at(HOUR + SECOND), "aaaUSDT", predict_price
    )
    assert values(history, "time_label", "real_price", "predicted_price") == [
        ("00:01:00", 105, 140),
        ("00:02:00", 90, 120),
        ("01:00:00", 105, 140),
        ("01:00:01", 120, 160),
    ]


@pytest.mark.parametrize(
    "after_ms, found", [(0, [105]), (10 * SECOND, [120]), (10_001, [])]
)
def test_latest_price_expires_after_ten_seconds(spark, after_ms, found):
    latest = prices.latest_prices(make_ticks(spark), at(HOUR + after_ms))
    assert [row.real_price for row in latest.collect()] == found


def test_latest_price_precision_is_configurable(spark):
    latest = prices.latest_prices(
        make_ticks(spark), at(6 * SECOND), "tinyusdt", decimals=8
    )
    assert values(latest, "real_price") == [(0.00001,)]


@pytest.mark.parametrize("poll_ms, max_age_ms", [(2, 10), (3, 7), (5, 2)])
def test_live_feed_matches_polling(spark, poll_ms, max_age_ms):
    offsets = [step * step % 9973 for step in range(700)]
    ticks = make_ticks(spark, (("A", 1.0, 1.0, offset) for offset in offsets))
    polled = (
        (poll, max((t for t in offsets if poll - max_age_ms <= t < poll), default=None))
        for poll in range(1, 10_000, poll_ms)
    )
    feed = prices.replay_live_feed(ticks, START_MS + 1, poll_ms, max_age_ms)
    assert values(feed, "poll_time", "point_time") == [
        row for row in polled if row[1] is not None
    ]


def test_chart_buffer_requires_history_and_keeps_latest_points(spark):
    trades = [("A", 1.0, 1.0, 0), ("A", 2.0, 1.0, HOUR), ("NEW", 3.0, 1.0, HOUR)]
    buffer = charts.chart_buffer(
        make_ticks(spark, trades), at(HOUR), at(2 * HOUR), size=2
    )
    assert values(buffer, "symbol", "point_index", "origin") == [
        ("A", 4, "live"),
        ("A", 5, "live"),
    ]


def test_series_tail_and_view_select_expected_indices(spark):
    series = charts.index_series(
        spark.range(2005).selectExpr("'A' AS symbol", "id AS point_time")
    )
    assert values(charts.tail_series(series, 2000), "point_index") == list(
        zip(range(5, 2005))
    )
    assert values(charts.get_view_at_index(series, 400), "point_index") == list(
        zip(range(100, 401))
    )


def test_range_low_ignores_zero_prices(spark):
    trades = (
        ("A", price, 1.0, n * MINUTE)
        for n, price in enumerate([100.0, 0.0, 120.0, 110.0])
    )
    stats = charts.range_stats(make_ticks(spark, trades), at(5 * MINUTE), ranges=[15])
    assert values(stats) == [("A", 15, 4, 110, 120, 100, 10, "up")]


@pytest.mark.parametrize("preceding", [0, 1, 6, 49])
def test_scrub_windows_support_any_window_size(spark, preceding):
    series = [float(step * 37 % 101) for step in range(120)]
    ticks = make_ticks(
        spark, (("A", price, 1.0, n * MINUTE) for n, price in enumerate(series))
    )
    views = [series[max(0, n - preceding) : n + 1] for n in range(len(series))]
    actual = charts.scrub_windows(ticks, preceding)
    assert values(actual, "point_index", "view_count", "view_high", "view_low") == [
        (n, len(view), max(view), min(view)) for n, view in enumerate(views)
    ]


def test_summary_pushes_down_time_filters_and_prunes_columns(spark, market_dir, capsys):
    dashboard.market_summary(spark, market_dir).explain("formatted")
    scan = capsys.readouterr().out.split("PushedFilters:")[1].split("\n\n")[0]
    assert "GreaterThanOrEqual(event_ms" in scan and "LessThan(event_ms" in scan
    assert "volume" not in scan and "received_at" not in scan
