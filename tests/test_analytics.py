"""Test indicators, correlations and approximate aggregates against NumPy, pandas and DuckDB."""

from bisect import bisect_left, bisect_right
from random import Random

import numpy as np
import pandas as pd
import pytest

from tapeline.functions.clock import MINUTE
from tapeline.operators import correlation, indicators
from tapeline.operators.components import component_roots
from tapeline.plans import analytics, analytics_sql, quality, quality_sql
from tapeline.sources.tables import read_table
from tests.compare import assert_matches_sql, connect_duckdb
from tests.rows import make_ticks, values


@pytest.fixture(params=["market_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_ema_matches_pandas_across_many_blocks(spark):
    prices = pd.Series(np.exp(np.random.default_rng(0).normal(0, 0.3, 5000).cumsum()))
    ticks = make_ticks(
        spark, (("A", price, 1.0, 2 * n * MINUTE) for n, price in enumerate(prices))
    )
    actual = (
        indicators.compute_ema_trend(ticks, fast=2, slow=12)
        .orderBy("minute_start")
        .toPandas()
    )
    np.testing.assert_allclose(
        actual.ema_fast, prices.ewm(span=2, adjust=False).mean(), 1e-11
    )
    np.testing.assert_allclose(
        actual.ema_slow, prices.ewm(span=12, adjust=False).mean(), 1e-11
    )


def test_comovement_groups_do_not_depend_on_block_size(spark, market_dir):
    groups = correlation.comovement_groups(
        read_table(spark, market_dir, "ticks"), block_symbols=5
    )
    assert_matches_sql(groups, analytics_sql.COMOVEMENT_GROUPS, market_dir)
    assert groups.where("group_size > 2").count() > 0


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = Random(2).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), (900, 500), (900, 501), (900, 500), (700, 700)]
    roots = component_roots(spark.createDataFrame(edges, "a long, b long"))
    assert values(roots) == [
        *((node, 0) for node in range(1, 200)),
        (501, 500),
        (900, 500),
    ]


@pytest.mark.parametrize("max_gram_hours", [0, 1000])
def test_factor_loadings_match_dense_svd(spark, data_dir, max_gram_hours):
    hourly = connect_duckdb(data_dir).sql(analytics_sql.HOURLY_RETURNS).df()
    returns = hourly.pivot(index="bucket_ms", columns="symbol", values="log_return")
    returns = returns.loc[:, (returns.count() >= 24) & (returns.nunique() > 1)]
    centred = (returns - returns.mean()).fillna(0)
    _, singular_values, components = np.linalg.svd(
        centred / np.sqrt((centred**2).sum())
    )

    ticks = read_table(spark, data_dir, "ticks")
    actual = correlation.factor_loadings(
        ticks, max_gram_hours=max_gram_hours
    ).toPandas()
    actual = actual.set_index("symbol").sort_index()
    assert actual.return_count.to_dict() == returns.count().to_dict()
    first_component = components[0] * np.sign(components[0].sum())
    np.testing.assert_allclose(actual.loading, first_component, atol=1e-8)
    np.testing.assert_allclose(
        actual.explained_share, singular_values[0] ** 2 / len(actual)
    )


def _pair_with_exact_values(estimates, sql: str, data_dir):
    """Yield each estimated row with the exact value for its symbol and period."""
    exact_rows = connect_duckdb(data_dir).sql(sql).fetchall()
    for row, exact in zip(sorted(estimates.collect()), exact_rows, strict=True):
        assert row[:3] == exact[:3]
        yield row, exact[3]


def _assert_quantile(estimate, sorted_values: list, quantile: float) -> None:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_trade_size_quantiles_are_within_rank_tolerance(spark, data_dir):
    estimates = analytics.approx_trade_size_quantiles(spark, data_dir)
    for row, volumes in _pair_with_exact_values(
        estimates, analytics_sql.SORTED_TRADE_SIZES, data_dir
    ):
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99)):
            _assert_quantile(estimate, volumes, quantile)


def test_lag_quantiles_are_within_rank_tolerance(spark, data_dir):
    hourly_lags = connect_duckdb(data_dir).sql(quality_sql.SORTED_LAGS_BY_HOUR)
    estimates = (
        quality.approx_ingest_lag(spark, data_dir).orderBy("hour_start").collect()
    )
    for row, (lags,) in zip(estimates, hourly_lags.fetchall(), strict=True):
        assert row[1:4] == (len(lags), sum(lag > 600_000 for lag in lags), lags[-1])
        for estimate, quantile in zip(row[4:], (0.5, 0.95, 0.99)):
            _assert_quantile(estimate, lags, quantile)


def test_distinct_price_counts_are_within_five_percent(spark, data_dir):
    estimates = analytics.approx_distinct_price_levels(spark, data_dir)
    for row, exact_count in _pair_with_exact_values(
        estimates, analytics_sql.DISTINCT_PRICE_COUNTS, data_dir
    ):
        assert abs(row.price_levels - exact_count) <= 0.05 * exact_count
