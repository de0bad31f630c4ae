"""Tests that validate each plan, comparing it with its reference SQL where available."""

import re

import pytest

from tapeline.plans.catalog import PLANS, get_reference_sql
from tapeline.plans.defaults import AS_OF
from tapeline.sources.parquet import ParquetTable
from tapeline.sources.specs import RAW_TICKS
from tapeline.sources.tables import read_table
from tests.awkward import write_empty_tables, write_table
from tests.compare import assert_matches_sql

EXACT_PLANS = [name for name in PLANS if get_reference_sql(name)]
APPROXIMATE_PLANS = [name for name in PLANS if not get_reference_sql(name)]
# These plans prefilter rows with lookups, so also run their edge cases with broadcast joins.
PRUNING_PLANS = [
    "max_drawdown",
    "whale_trades",
    "live_request_prices",
    "match_alerts",
    "alert_cooldown",
]
RECENT_DATA_PLANS = [
    "market_summary",
    "market_breadth",
    "active_symbols",
    "price_history",
    "latest_prices",
    "chart_history_with_live",
    "chart_range_stats",
]
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("name", EXACT_PLANS)
def test_plan_matches_sql_on_realistic_data(spark, market_dir, name, capsys):
    result = PLANS[name](spark, market_dir)
    assert_matches_sql(result, get_reference_sql(name), market_dir)
    result.explain()
    physical_plan = capsys.readouterr().out
    assert not [
        operator for operator in FORBIDDEN_OPERATORS if operator in physical_plan
    ]


@pytest.mark.parametrize("name", EXACT_PLANS)
def test_plan_matches_sql_on_edge_cases(
    spark, awkward_dir, as_if_huge, configure, name
):
    configure(
        {
            "spark.tapeline.filesPerBatch": 1,
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    assert_matches_sql(
        PLANS[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
    )


@pytest.mark.parametrize("name", PRUNING_PLANS)
def test_plan_matches_sql_on_edge_cases_with_broadcast_joins(spark, awkward_dir, name):
    assert_matches_sql(
        PLANS[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
    )


@pytest.fixture(scope="module")
def nanosecond_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("nanoseconds")
    event_times = [
        1_741_000_000_000 * 10**6 + 60_000,
        1_741_000_000_000 * 10**6,
        1_741_000_000_000,
    ]
    write_table(
        data_dir,
        "ticks",
        [(n, "A", 1.0 + n, 1.0, ms, AS_OF) for n, ms in enumerate(event_times)],
    )
    write_table(data_dir, "user_alerts", [(1, 1, "A", "PRICE", "UP", 9.0, True, AS_OF)])
    return write_empty_tables(data_dir)


def test_ingest_lag_includes_nanosecond_timestamps(spark, nanosecond_dir):
    assert PLANS["approx_ingest_lag"](spark, nanosecond_dir).first().tick_count == 3


@pytest.fixture(scope="module")
def lake_dir(spark, awkward_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("lake")
    ticks_table = ParquetTable(spark, data_dir / "ticks.parquet", RAW_TICKS)
    ticks_table.append(read_table(spark, awkward_dir, "ticks"))
    return str(data_dir)


@pytest.mark.parametrize("name", RECENT_DATA_PLANS)
def test_recent_data_plan_prunes_date_partitions(
    spark, awkward_dir, lake_dir, name, capsys
):
    result = PLANS[name](spark, lake_dir)
    result.explain()
    filters = re.findall(r"PartitionFilters: \[(.{0,30})", capsys.readouterr().out)
    assert filters and all("event_date" in predicate for predicate in filters)
    assert_matches_sql(result, get_reference_sql(name), awkward_dir)


@pytest.mark.parametrize("name", APPROXIMATE_PLANS)
def test_approximate_plan_returns_rows_on_edge_cases(
    spark, awkward_dir, as_if_huge, name
):
    assert PLANS[name](spark, awkward_dir).toArrow().num_rows > 0


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables(spark, empty_dir, name):
    rows = [tuple(row) for row in PLANS[name](spark, empty_dir).collect()]
    assert rows == ([(0, 0, 0, 0.0)] if name == "market_breadth" else [])
