"""Tests for operators that mitigate data skew by spreading hot keys across tasks."""

from itertools import accumulate
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, struct
from tapeline.operators.asof import asof_join_last_price, with_forward_price
from tapeline.operators.charts import scrub_windows
from tapeline.operators.indicators import compute_ema_trend, moving_average_bands
from tapeline.operators.lookup import LookupTable
from tapeline.operators.slices import (
    running_max,
    running_sum,
    with_running_aggregates,
    with_time_slices,
)
from tests.rows import START_MS, make_ticks, values


@pytest.mark.parametrize(
    "event_ms",
    [
        "1740000000000 + id * 5000",
        "1740000000000 + if(id % 3 = 0, id, id * 5000)",
        "1740000000000 + if(id % 3 = 0, 7, id * 5000)",
        "1740000000000",
    ],
    ids=["steady", "rush", "crowded millisecond", "single millisecond"],
)
def test_time_slices_are_balanced_and_ordered(spark, as_if_huge, event_ms):
    seq_with_outlier = "if(id = 3, shiftleft(1L, 62), id) AS seq"
    df = spark.range(30_000).selectExpr(seq_with_outlier, f"{event_ms} AS event_ms")
    sort_key = struct("event_ms", "seq")
    slice_stats = (
        with_time_slices(df)
        .groupBy("slice")
        .agg(count("*"), F.min(sort_key), F.max(sort_key))
    )
    _, sizes, min_keys, max_keys = zip(*sorted(slice_stats.collect()))
    assert max(sizes) < 30_000 / 16
    assert all(
        prev_max < next_min for prev_max, next_min in zip(max_keys, min_keys[1:])
    )


def test_running_aggregates_accumulate_across_slices(spark, as_if_huge):
    rng = Random(5)
    prices = [float(rng.randrange(1000)) for _ in range(200)]
    ticks = make_ticks(
        spark, (("A", price, 1.0, n // 7) for n, price in enumerate(prices))
    )
    totals = with_running_aggregates(
        with_time_slices(ticks),
        ["symbol"],
        ["event_ms", "seq"],
        total=running_sum("price"),
        peak=running_max("price"),
    )
    expected = zip(range(1, 201), accumulate(prices), accumulate(prices, max))
    assert values(totals, "seq", "total", "peak") == list(expected)


@pytest.mark.parametrize("backward", [True, False])
def test_asof_join_matches_brute_force_search(spark, as_if_huge, backward):
    rng = Random(6)
    trades = [(rng.choice("AB"), float(n), 1.0, rng.randrange(300)) for n in range(150)]
    requests = [
        (n, rng.choice(["A", "B", "C", None]), rng.randrange(300)) for n in range(200)
    ]

    def search(symbol, offset):
        low, high = (offset - 5, offset) if backward else (offset, offset + 5)
        candidates = [
            (START_MS + t, p)
            for s, p, _, t in trades
            if s == symbol and low <= t <= high
        ]
        return (max if backward else min)(candidates, default=(None, None))

    ticks = make_ticks(spark, trades)
    if backward:
        requests_df = spark.createDataFrame(
            requests, "id long, symbol string, offset long"
        )
        joined = asof_join_last_price(
            requests_df, ticks, col("offset") + START_MS, 5, "id"
        )
        expected = [(n, *search(*request)) for n, *request in requests]
        assert values(joined, "id", "found_ms", "found_price") == expected
    else:
        expected = [
            (seq, search(s, t + 9)[1]) for seq, (s, _, _, t) in enumerate(trades, 1)
        ]
        assert values(with_forward_price(ticks, 9, 5), "seq", "found_price") == expected


def test_lookup_filters_rows_regardless_of_table_size(spark, as_if_huge):
    df = spark.range(100).selectExpr("id", "id % 10 AS key")
    assert (
        LookupTable(spark.range(2).toDF("key"), ["key"]).narrow(df, "id").count() == 20
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_is_broadcast_only_within_threshold(spark, configure, how):
    df = spark.range(100).selectExpr("id", "if(id < 90, 0, id) AS key")
    lookup_df = spark.createDataFrame(
        [(0, "x" * 500), (0, "y"), (95, None)], "key long, text string"
    )
    broadcast_lookup = LookupTable(lookup_df, ["key"])
    configure({"spark.tapeline.broadcastBytes": 500})
    shuffle_lookup = LookupTable(lookup_df, ["key"])
    assert broadcast_lookup.is_broadcast and not shuffle_lookup.is_broadcast
    expected = values(df.join(lookup_df, "key", how))
    assert (
        values(broadcast_lookup.join(df, "id", how))
        == values(shuffle_lookup.join(df, "id", how))
        == expected
    )


def test_hot_key_spread_scales_with_shuffle_partitions(spark, configure):
    configure(
        {
            "spark.tapeline.broadcastBytes": 1500,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.enabled": False,
        }
    )
    lookup = LookupTable(spark.range(100).toDF("key"), ["key"])
    joined = lookup.join(spark.range(3000).withColumn("key", lit(0) * col("id")), "id")
    partition_sizes = [
        row[1] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) < 3000 / 4


def test_hot_key_is_spread_regardless_of_lookup_size(spark, as_if_huge, configure):
    configure({"spark.sql.shuffle.partitions": 64, "spark.sql.adaptive.enabled": False})
    lookup = LookupTable(spark.range(9000).toDF("key"), ["key"])
    int_key_df = spark.range(9000).selectExpr("id", "int(if(id % 3 = 0, 7, id)) AS key")
    joined = lookup.join(int_key_df, "id")
    partition_sizes = [
        row[1] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 9000 / 12
