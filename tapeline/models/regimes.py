"""Detect market regimes by clustering hourly candles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, least, lit, log, stddev_pop

from tapeline.functions.clock import HOUR, to_time
from tapeline.functions.numbers import clamp, pct_change
from tapeline.operators.summaries import build_bucket_series
from tapeline.operators.ticks import filter_positive_ticks
from tapeline.workspace import materialize

# Clip bounds, in percent, that prevent bad prints from forming their own clusters.
MAX_CHANGE_PCT = 5.0
MAX_RANGE_PCT = 10.0


def market_regimes(ticks: DataFrame, num_regimes: int = 4, seed: int = 0) -> DataFrame:
    """Assign a ``regime`` (a zero-based cluster ID) to each symbol and traded hour.

    Hours are clustered with k-means on standardized price change, price range and log trade count.
    """
    hourly_bars = materialize(
        build_bucket_series(filter_positive_ticks(ticks), HOUR).select(
            "symbol",
            to_time("bucket_ms").alias("hour_start"),
            clamp(pct_change("open", "close"), -MAX_CHANGE_PCT, MAX_CHANGE_PCT).alias(
                "change_pct"
            ),
            least(pct_change("low", "high"), lit(MAX_RANGE_PCT)).alias("range_pct"),
            "trade_count",
        )
    )
    features = [col("change_pct"), col("range_pct"), log("trade_count")]
    row_count, *stddevs = hourly_bars.agg(
        count("*"), *map(stddev_pop, features)
    ).first()
    if row_count == 0:
        return hourly_bars.withColumn("regime", lit(0))

    # Distances are translation-invariant, so the features need scaling but not centering.
    scaled = array(
        *(feature / (stddev or 1.0) for feature, stddev in zip(features, stddevs))
    )
    features_df = hourly_bars.withColumn("features", array_to_vector(scaled))
    kmeans = KMeans(
        k=num_regimes, seed=seed, maxIter=100, tol=5e-3, predictionCol="regime"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
