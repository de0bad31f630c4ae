"""Tests for trained models: holdout accuracy, look-ahead bias and injected anomalies."""

import math
import os
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, unix_millis

from tapeline.functions.clock import HOUR, epoch_ms
from tapeline.models import forecasts
from tapeline.plans.defaults import TRAINING_CUTOFF
from tapeline.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.rows import at, make_ticks, values

CUTOFF_MS = epoch_ms(TRAINING_CUTOFF)
FORECAST_FUNCTIONS = [
    forecasts.forecast_prices,
    forecasts.forecast_trends,
    forecasts.forecast_volatility,
]


@pytest.fixture(scope="module")
def busy_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


def test_price_model_beats_baseline_with_one_corrupt_symbol(
    spark, busy_dir, tmp_path, reports
):
    corrupt_symbol = expr("if(pmod(hash(seq), 3) = 0, 'GARBLED', symbol)")
    ticks = read_table(spark, busy_dir, "ticks").withColumn("symbol", corrupt_symbol)
    forecasts.forecast_prices(ticks, TRAINING_CUTOFF, str(tmp_path / "model"))
    (report,) = reports("price model")
    assert report["model_error"] < report["baseline_error"]


@pytest.mark.parametrize("forecast", FORECAST_FUNCTIONS)
def test_forecasts_have_no_look_ahead_bias(spark, market_dir, tmp_path, forecast):
    ticks = read_table(spark, market_dir, "ticks")
    end_ms = CUTOFF_MS + 5 * HOUR
    full_df = forecast(ticks, TRAINING_CUTOFF, str(tmp_path / "whole"))
    truncated_df = forecast(
        ticks.filter(col("event_ms") < end_ms), TRAINING_CUTOFF, str(tmp_path / "cut")
    )
    label_columns = ("next_close", "went_up", "next_volatility")
    expected_df = full_df.filter(unix_millis(full_df.columns[1]) < end_ms)
    assert_same_rows(
        truncated_df.drop(*label_columns), expected_df.drop(*label_columns)
    )


@pytest.mark.parametrize(
    "forecast, neutral", list(zip(FORECAST_FUNCTIONS, [3.0, 0.5, 70.7107]))
)
def test_forecast_is_neutral_without_training_data(
    spark, tmp_path, reports, forecast, neutral
):
    ticks = make_ticks(spark, [("A", 1.0, 1.0, 0), ("A", 3.0, 1.0, 1)])
    (row,) = forecast(ticks, at(0), str(tmp_path / "model")).drop("trend").collect()
    assert row[-1] == pytest.approx(neutral)
    (report,) = (
        reports("price model")
        + reports("trend classifier")
        + reports("volatility model")
    )
    assert report["trained_rows"] == 0
    assert not (tmp_path / "model").exists()
