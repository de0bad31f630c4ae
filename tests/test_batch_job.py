"""Test batch layer rebuilds, refreshes and loads, including reruns and interrupted runs."""

from datetime import timedelta
from pathlib import Path

import pytest

from tapeline.functions.clock import HOUR, MINUTE
from tapeline.jobs.batch import get_refresh_cutoff
from tapeline.jobs.lake import Lake, load_raw_ticks, validate_log_records
from tapeline.operators.candles import market_stats, ohlcv_candles
from tapeline.operators.messages import parse_ticks
from tapeline.operators.profiles import (
    symbol_profiles,
    get_top_by_volume,
    summarize_trades,
)
from tapeline.operators.ticks import filter_valid_ticks
from tapeline.plans import quality
from tapeline.plans.defaults import AS_OF, FIRST_LAKE_LOAD
from tapeline.plans.places import create_table, price_log
from tapeline.sources.specs import QUARANTINE, RAW_TICKS
from tests.compare import assert_same_rows
from tests.rows import at, values


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def assert_table_equals(table, expected):
    assert_same_rows(table.read().select(*expected.columns), expected)


def test_refresh_cutoff_aligns_to_bucket_boundary():
    assert get_refresh_cutoff(at(150 * MINUTE), 120) == at(0)
    assert get_refresh_cutoff(at(6 * HOUR - 1), 120) == at(0)
    assert get_refresh_cutoff(at(6 * HOUR), 120) == at(4 * HOUR)


def test_raw_load_appends_only_missing_records(spark, awkward_dir):
    log = price_log(spark, awkward_dir)
    raw_table = create_table(spark, RAW_TICKS)
    load_raw_ticks(log.read(until=FIRST_LAKE_LOAD), raw_table)
    initial_files = set(Path(raw_table.path).rglob("*.parquet"))
    overlapping_records = log.read(since=FIRST_LAKE_LOAD - timedelta(hours=2))
    load_raw_ticks(overlapping_records, raw_table)
    # Simulate a load that was interrupted before all of its files were committed.
    for file in sorted(set(Path(raw_table.path).rglob("*.parquet")) - initial_files)[
        ::2
    ]:
        file.unlink()
    assert load_raw_ticks(overlapping_records, raw_table) > 0
    assert load_raw_ticks(overlapping_records, raw_table) == 0
    assert_table_equals(raw_table, filter_valid_ticks(parse_ticks(log.read())))
    assert all(file.exists() for file in initial_files)


def test_validation_routes_each_record_to_exactly_one_table(spark, awkward_dir):
    records = price_log(spark, awkward_dir).read()
    accepted = create_table(spark, RAW_TICKS)
    quarantine = create_table(spark, QUARANTINE)
    for _ in range(2):
        validate_log_records(records, accepted, quarantine)
    stored = accepted.read().select("seq").union(quarantine.read().select("seq"))
    assert_same_rows(stored, records.select("seq"))
    assert_table_equals(quarantine, records.join(accepted.read(), "seq", "left_anti"))


def test_candle_check_reports_violation_counts(spark, awkward_dir, reports):
    violations = quality.candle_table_check(spark, awkward_dir)
    assert reports("candle check") == [
        dict(violations.groupBy("violation").count().collect())
    ]
