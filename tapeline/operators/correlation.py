"""Correlation, clustering and factor analysis of symbols' hourly returns."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    covar_pop,
    explode,
    flatten,
    greatest,
    lag,
    least,
    lit,
    log,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from tapeline.functions.clock import HOUR
from tapeline.operators.components import component_roots
from tapeline.operators.summaries import build_bucket_series
from tapeline.operators.ticks import filter_positive_ticks, filter_by_watch_list
from tapeline.workspace import materialize

MIN_HOURS = 24
SYMBOLS_PER_BLOCK = 256
# Variance below this fraction of the mean square is rounding error, so the series is constant.
MIN_VARIANCE = 1e-12
MAX_GRAM_HOURS = 2048


def hourly_returns(ticks: DataFrame) -> DataFrame:
    """Compute ``log_return`` per symbol and traded hour; null if the prior hour had no trades."""
    symbol_window = Window.partitionBy("symbol").orderBy("bucket_ms")
    is_consecutive = lag("bucket_ms").over(symbol_window) == col("bucket_ms") - HOUR
    log_return = log(col("close") / lag("close").over(symbol_window))
    return build_bucket_series(filter_positive_ticks(ticks), HOUR).select(
        "symbol",
        col("bucket_ms").alias("hour"),
        when(is_consecutive, log_return).alias("log_return"),
    )


def _known(returns: DataFrame) -> DataFrame:
    return returns.where(col("log_return").isNotNull())


def _is_non_constant(name: str) -> Column:
    return F.min(name) < F.max(name)


def watchlist_correlations(
    ticks: DataFrame, watch_list: DataFrame, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Compute each symbol's correlation and beta to each watched symbol over their common hours."""
    returns = materialize(_known(hourly_returns(ticks)))
    watched_returns = filter_by_watch_list(returns, watch_list).toDF(
        "watched_symbol", "hour", "watched_return"
    )
    both_non_constant = _is_non_constant("log_return") & _is_non_constant(
        "watched_return"
    )
    covariance = when(both_non_constant, covar_pop("log_return", "watched_return"))
    stddev_product = stddev_pop("log_return") * stddev_pop("watched_return")
    return (
        returns.join(watched_returns, "hour")
        .where(col("symbol") != col("watched_symbol"))
        .groupBy("watched_symbol", "symbol")
        .agg(
            F.count("*").alias("hour_count"),
            try_divide(covariance, stddev_product).alias("correlation"),
            try_divide(covariance, var_pop("watched_return")).alias("beta"),
        )
        .where(col("hour_count") >= min_hours)
    )


def comovement_groups(
    ticks: DataFrame,
    min_correlation: float = 0.7,
    min_hours: int = MIN_HOURS,
    block_symbols: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Group symbols into the connected components of their return correlation graph.

    The correlation matrix is exact but never materialized. It is computed in tiles, one per pair of
    blocks of about ``block_symbols`` symbols. A tile emits one row per linked symbol, with its degree
    and local component representative, so even a fully correlated market needs no pairwise output.
    """
    return_struct = when(col("log_return").isNotNull(), struct("hour", "log_return"))
    series = materialize(
        hourly_returns(ticks)
        .groupBy("symbol")
        .agg(collect_list(return_struct).alias("entries"))
        .select("symbol", "entries.hour", "entries.log_return")
    )
    eligible_series = series.where(size("hour") >= min_hours)
    num_blocks = max(1, math.ceil(eligible_series.count() / block_symbols))
    tile_components = materialize(
        _compute_tile_components(
            eligible_series, num_blocks, min_correlation, min_hours
        )
    )

    roots = component_roots(tile_components.select("symbol", "representative")).toDF(
        "symbol", "root"
    )
    degrees = tile_components.groupBy("symbol").agg(F.sum("links").alias("links"))
    member_counts = roots.groupBy(col("root").alias("group_symbol")).count()
    return (
        series.select("symbol")
        .join(roots, "symbol", "left")
        .join(degrees, "symbol", "left")
        .withColumn("group_symbol", coalesce("root", "symbol"))
        .join(member_counts, "group_symbol", "left")
        .select(
            "symbol",
            "group_symbol",
            (coalesce("count", lit(0)) + 1).alias("group_size"),
            coalesce("links", lit(0)).alias("link_count"),
        )
    )


def _compute_tile_components(
    series: DataFrame, num_blocks: int, min_correlation: float, min_hours: int
) -> DataFrame:
    """Return each linked symbol's degree (``links``) and component ``representative`` per tile."""

    def build_adjacency_matrix(
        tile: pd.DataFrame, left_mask: np.ndarray, right_mask: np.ndarray
    ) -> np.ndarray:
        hours, col_indices = np.unique(
            np.concatenate(tile["hour"].to_list()), return_inverse=True
        )
        row_indices = np.repeat(np.arange(len(tile)), tile["hour"].map(len))
        observed, values = np.zeros((2, len(tile), len(hours)))
        observed[row_indices, col_indices] = 1
        values[row_indices, col_indices] = np.concatenate(
            [returns - returns.mean() for returns in tile["log_return"]]
        )

        def pairwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            """Return the dot product over common hours for each symbol pair across the blocks."""
            return left[left_mask] @ right[right_mask].T

        overlap_counts = pairwise_dot(observed, observed)
        sums = np.array(
            [pairwise_dot(values, observed), pairwise_dot(observed, values)]
        )
        sum_squares = np.array(
            [pairwise_dot(values**2, observed), pairwise_dot(observed, values**2)]
        )
        variances = overlap_counts * sum_squares - sums**2
        covariance = overlap_counts * pairwise_dot(values, values) - sums.prod(axis=0)
        both_non_constant = (
            variances > MIN_VARIANCE * overlap_counts * sum_squares
        ).all(axis=0)
        is_correlated = covariance >= min_correlation * np.sqrt(
            np.abs(variances.prod(axis=0))
        )
        adjacency = np.zeros((len(tile), len(tile)), bool)
        adjacency[np.ix_(left_mask, right_mask)] = (
            (overlap_counts >= min_hours) & both_non_constant & is_correlated
        )
        np.fill_diagonal(adjacency, False)
        return adjacency | adjacency.T

    def label_components(adjacency: np.ndarray) -> np.ndarray:
        labels = np.arange(len(adjacency))
        while True:
            new_labels = labels[
                np.where(adjacency, labels, labels[:, None]).min(axis=1)
            ]
            if (new_labels == labels).all():
                return labels
            labels = new_labels

    def cluster_tile(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("symbol")
        adjacency = build_adjacency_matrix(
            tile, *(tile["block"].to_numpy() == block for block in key)
        )
        symbols = tile["symbol"].to_numpy()
        representatives = symbols[label_components(adjacency)]
        columns = {
            "symbol": symbols,
            "representative": representatives,
            "links": adjacency.sum(axis=1),
        }
        return pd.DataFrame(columns)[adjacency.any(axis=1)]

    return (
        series.withColumn("block", pmod(F.hash("symbol"), lit(num_blocks)))
        .withColumn("other", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(
            {"row": least("block", "other"), "column": greatest("block", "other")}
        )
        .groupBy("row", "column")
        .applyInPandas(cluster_tile, "symbol string, representative string, links long")
    )


def factor_loadings(
    ticks: DataFrame, min_hours: int = MIN_HOURS, max_gram_hours: int = MAX_GRAM_HOURS
) -> DataFrame:
    """Compute each symbol's loading on the market factor, and the share of variance it explains.

    The loadings are the leading left singular vector of the symbol-by-hour matrix of standardised
    returns, signed so that their sum is non-negative.
    """
    symbol_window = Window.partitionBy("symbol")
    log_return = col("log_return")
    centered_norm = stddev_pop(log_return).over(symbol_window) * sqrt(
        F.count("*").over(symbol_window)
    )
    normalized_returns = materialize(
        _known(hourly_returns(ticks))
        .select(
            "symbol",
            "hour",
            F.count("*").over(symbol_window).alias("return_count"),
            (
                F.min(log_return).over(symbol_window)
                < F.max(log_return).over(symbol_window)
            ).alias("varies"),
            try_divide(
                log_return - avg(log_return).over(symbol_window), centered_norm
            ).alias("value"),
        )
        .where(col("varies") & (col("return_count") >= min_hours))
    )
    factor, singular_value = _compute_leading_factor(normalized_returns, max_gram_hours)
    exposures = materialize(
        normalized_returns.join(factor, "hour")
        .groupBy("symbol", "return_count")
        .agg(F.sum(col("value") * col("weight")).alias("exposure"))
    )
    symbol_count, total_exposure = exposures.agg(
        F.count("*"), F.sum("exposure")
    ).first()
    return exposures.select(
        "symbol",
        "return_count",
        (col("exposure") / math.copysign(singular_value, total_exposure or 0.0)).alias(
            "loading"
        ),
        lit(singular_value**2 / max(symbol_count, 1)).alias("explained_share"),
    )


def _compute_leading_factor(
    normalized_returns: DataFrame, max_gram_hours: int
) -> tuple[DataFrame, float]:
    """Return the leading right singular vector (a ``weight`` per ``hour``) and its singular value.

    Only hour-indexed values are collected to the driver. A short history needs one pass to build
    the hour-by-hour Gram matrix; a long one is solved by distributed Lanczos iteration.
    """
    spark = normalized_returns.sparkSession
    hours = sorted(
        row.hour for row in normalized_returns.select("hour").distinct().collect()
    )
    if not hours:
        return spark.createDataFrame([], "hour long, weight double"), 1.0

    positions = spark.createDataFrame(
        pa.table({"hour": hours, "position": range(len(hours))})
    )
    previous_position = lag("position", 1, -1).over(
        Window.partitionBy("symbol").orderBy("position")
    )

    def zeros(count: Column) -> Column:
        return array_repeat(lit(0.0), count.cast("int"))

    padded_segments = sort_array(collect_list(struct("position", "run")))["run"]
    dense_array = concat(
        flatten(padded_segments), zeros(len(hours) - 1 - F.max("position"))
    )
    vectors = (
        normalized_returns.join(positions, "hour")
        .withColumn(
            "run",
            array_append(zeros(col("position") - previous_position - 1), col("value")),
        )
        .groupBy("symbol")
        .agg(dense_array.alias("dense"))
        .select(array_to_vector("dense").alias("row"))
    )
    matrix = RowMatrix(
        materialize(MLUtils.convertVectorColumnsFromML(vectors)), numCols=len(hours)
    )
    if len(hours) <= max_gram_hours:
        eigenvalues, eigenvectors = np.linalg.eigh(
            matrix.computeGramianMatrix().toArray()
        )
        weights = eigenvectors[:, -1]
        singular_value = math.sqrt(eigenvalues[-1])
    else:
        svd = matrix.computeSVD(1)
        weights = svd.V.toArray()[:, 0]
        singular_value = float(svd.s[0])
    return (
        spark.createDataFrame(pa.table({"hour": hours, "weight": weights})),
        singular_value,
    )
