"""Batch serving of history and live requests from stored points, as of each request's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    upper,
)

from tapeline.functions.clock import HOUR, MINUTE, floor_to, last_ms_before, to_time
from tapeline.operators.asof import asof_join_last_price
from tapeline.operators.lookup import LookupTable
from tapeline.operators.points import downsample
from tapeline.operators.prices import (
    MAX_PRICE_AGE_MS,
    HISTORY_WINDOW_MS,
    PriceModel,
    with_served_prices,
)
from tapeline.operators.summaries import time_bucket
from tapeline.workspace import materialize

REQUEST_KEYS = ("request_id", "endpoint", "symbol")


def serve_prices(
    requests: DataFrame, points: DataFrame, model: PriceModel
) -> DataFrame:
    """Return the ``price_history`` or ``latest_prices`` result for each request's symbol and time."""
    price_requests = materialize(
        requests.filter(col("endpoint").isin("history", "live") & isnotnull("symbol"))
        .select(*REQUEST_KEYS[:2], upper("symbol").alias("symbol"), "requested_at")
        .distinct()
        .withColumn("until_ms", last_ms_before("requested_at"))
        .withColumn("from_ms", col("until_ms") - HISTORY_WINDOW_MS + 1)
    )
    requested_hours = (
        _explode_by_hour(price_requests).select("symbol", "hour").distinct()
    )
    bucketed_points = points.select(
        "symbol", "event_ms", "seq", "price", time_bucket(HOUR).alias("hour")
    )
    pruned_points = LookupTable(requested_hours, requested_hours.columns).narrow(
        bucketed_points, spread_by="seq"
    )

    is_live = col("endpoint") == "live"
    latest = asof_join_last_price(
        price_requests.filter(is_live),
        pruned_points,
        col("until_ms"),
        MAX_PRICE_AGE_MS - 1,
        REQUEST_KEYS[0],
    )
    live_prices = latest.filter(isnotnull("found_ms")).select(
        *REQUEST_KEYS,
        to_time("found_ms").alias("point_time"),
        col("found_price").alias("price"),
    )
    history_requests = price_requests.filter(~is_live)
    minute_means = _average_full_minutes(history_requests, pruned_points).unionByName(
        _average_partial_minutes(history_requests, pruned_points)
    )
    point_time = least(to_time(col("bucket_ms") + MINUTE), "requested_at").alias(
        "point_time"
    )
    responses = with_served_prices(
        live_prices.unionByName(
            minute_means.select(*REQUEST_KEYS, point_time, "price")
        ),
        model,
    )
    return responses.select(
        *REQUEST_KEYS, "point_time", "real_price", "predicted_price"
    )


def _explode_by_hour(requests: DataFrame) -> DataFrame:
    hours = sequence(floor_to("from_ms", HOUR), "until_ms", lit(HOUR).cast("long"))
    return requests.withColumn("hour", explode(hours))


def _average_full_minutes(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Return the mean price of each minute strictly between a request's first and last minute."""
    minute_struct = struct("bucket_ms", col("mean_price").alias("price"))
    by_hour = downsample(points, by=["hour"]).groupBy("symbol", "hour")
    hour_lookup = LookupTable(
        by_hour.agg(collect_list(minute_struct).alias("minutes")), ["symbol", "hour"]
    )
    return (
        hour_lookup.join(_explode_by_hour(requests), "request_id")
        .select(*requests.columns, inline("minutes"))
        .filter(col("bucket_ms").between(col("from_ms") + 1, col("until_ms") - MINUTE))
        .select(*REQUEST_KEYS, "requested_at", "bucket_ms", "price")
    )


def _average_partial_minutes(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Return the mean price of the in-range part of each request's first and last minute.

    A running average is read at each range boundary: forward from the start of the minute for
    ``side`` 1, backward from its end for -1. A window partition holds at most one point and one
    boundary per millisecond, however many trades and requests the minute had.
    """
    partition_keys = ["symbol", "bucket_ms", "side"]
    sort_key = (col("side") * col("event_ms")).alias("step")
    both_sides = explode(lit([1, -1]))
    request_boundaries = (
        requests.withColumn("side", both_sides)
        .withColumn("event_ms", expr("if(side > 0, until_ms, from_ms)"))
        .select(*REQUEST_KEYS, "requested_at", time_bucket(MINUTE), "side", sort_key)
    )
    boundaries = request_boundaries.select(*partition_keys, "step").distinct()
    points_by_side = points.withColumn("side", both_sides).select(
        "symbol", time_bucket(MINUTE), "side", sort_key, "price"
    )
    partial_minute_points = LookupTable(
        boundaries.select(*partition_keys).distinct(), partition_keys
    ).join(points_by_side, "step", "left_semi")
    running_window = Window.partitionBy(*partition_keys).orderBy("step")
    boundary_means = (
        partial_minute_points.unionByName(boundaries, allowMissingColumns=True)
        .withColumn("mean", avg("price").over(running_window))
        .filter(isnull("price") & isnotnull("mean"))
        .select(*partition_keys, "step", col("mean").alias("price"))
    )
    request_means = LookupTable(boundary_means, [*partition_keys, "step"]).join(
        request_boundaries, "request_id"
    )
    return request_means.select(*REQUEST_KEYS, "requested_at", "bucket_ms", "price")
