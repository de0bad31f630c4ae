"""Alert evaluation and reporting: match alert rules against ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    min_by,
    row_number,
    struct,
    to_timestamp,
    unix_micros,
    when,
)

from tapeline.functions.clock import DAY, HOUR, floor_to, to_date, to_time
from tapeline.functions.numbers import is_finite, pct_change
from tapeline.operators.lookup import LookupTable
from tapeline.operators.rules import PRICE_DOWN, PRICE_UP, filter_evaluable_rules
from tapeline.operators.slices import (
    running_max,
    running_min,
    running_sum,
    with_preceding_value,
)
from tapeline.operators.summaries import summarize
from tapeline.operators.thresholds import (
    find_threshold_crossings,
    aggregate_rule_matches,
    firings,
    filter_new_extremes,
)
from tapeline.operators.ticks import (
    filter_positive_ticks,
    filter_timestamped_ticks,
    filter_valid_ticks,
)
from tapeline.workspace import materialize

MIN_ARRIVAL_SEQ = -(2**63)


def match_alerts(
    ticks: DataFrame, rules: DataFrame, active_only: bool = True
) -> DataFrame:
    """Return one alert per matching (rule, tick) pair, with the columns of both."""
    return firings(
        filter_valid_ticks(ticks), filter_evaluable_rules(rules, active_only)
    )


def price_crossings(ticks: DataFrame, rules: DataFrame) -> DataFrame:
    """Return alerts only for ticks where the price crosses an active price rule's target."""
    prices = filter_positive_ticks(ticks).select("symbol", "seq", "event_ms", "price")
    price_moves = with_preceding_value(prices, ["symbol"], "price").select(
        "symbol",
        "seq",
        to_time("event_ms").alias("event_time"),
        col("preceding_value").alias("previous_price"),
        "price",
    )
    return find_threshold_crossings(price_moves, filter_evaluable_rules(rules)).drop(
        "symbol"
    )


def backtest_rules(ticks: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule's firing count and first and last firing times, including paused rules."""
    ticks = filter_valid_ticks(ticks)
    firing_stats = aggregate_rule_matches(
        ticks,
        filter_evaluable_rules(rules, active_only=False),
        fire_count=running_sum(lit(1)),
        first_ms=running_min("event_ms"),
        last_ms=running_max("event_ms"),
    )
    return (
        rules.join(ticks.groupBy("symbol").count(), "symbol", "left")
        .join(
            firing_stats.select("alert_id", "fire_count", "first_ms", "last_ms"),
            "alert_id",
            "left",
        )
        .select(
            "alert_id",
            coalesce("count", lit(0)).alias("tick_count"),
            coalesce("fire_count", lit(0)).alias("fire_count"),
            to_time("first_ms").alias("first_fired_at"),
            to_time("last_ms").alias("last_fired_at"),
        )
    )


def first_alerts(ticks: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each active rule that fires, with its first matching tick in arrival order.

    Spark needs a sort to aggregate the minimum of a struct, but not of a number. The first pass
    therefore finds each rule's earliest matching arrival time, and the second compares full structs
    only for ticks at those times. Both skip ticks within their symbol's range from earlier hours.
    """
    arrival_us = coalesce(
        unix_micros(to_timestamp("received_at")), lit(MIN_ARRIVAL_SEQ)
    )
    ticks = filter_valid_ticks(ticks).withColumn("arrival_us", arrival_us)
    ticks = filter_new_extremes(ticks, period=floor(col("arrival_us") / (1000 * HOUR)))
    fired_rules = materialize(
        aggregate_rule_matches(
            ticks, filter_evaluable_rules(rules), arrival_us=running_min("arrival_us")
        )
    )
    join_keys = ["symbol", "arrival_us"]
    candidate_ticks = LookupTable(
        fired_rules.select(*join_keys).distinct(), join_keys
    ).narrow(ticks, spread_by="seq")
    tick_struct = struct("received_at", "seq", "price", "volume", "event_ms")
    first_matches = aggregate_rule_matches(
        candidate_ticks, fired_rules, first_tick=running_min(tick_struct)
    )
    return first_matches.select(*rules.columns, "first_tick.*")


def daily_digest(ticks: DataFrame, rules: DataFrame) -> DataFrame:
    """Count alerts, rules and symbols per user and UTC day, and find the most alerted symbol."""
    per_rule = aggregate_rule_matches(
        filter_timestamped_ticks(ticks).withColumn("day", floor_to("event_ms", DAY)),
        filter_evaluable_rules(rules).filter(col("user_id").isNotNull()),
        by=["day"],
        alerts=running_sum(lit(1)),
    )
    per_symbol = per_rule.groupBy("user_id", "day", "symbol").agg(
        F.sum("alerts").alias("alerts"), F.count("*").alias("rules")
    )
    return per_symbol.groupBy("user_id", to_date("day").alias("alert_date")).agg(
        F.sum("alerts").alias("alert_count"),
        F.sum("rules").alias("rule_count"),
        F.count("*").alias("symbol_count"),
        min_by("symbol", struct(-col("alerts"), "symbol")).alias("top_symbol"),
    )


def nearest_to_firing(ticks: DataFrame, rules: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` pending price rules nearest the last price, per symbol and direction."""
    last_prices = summarize(
        filter_positive_ticks(ticks, any_clock=True), "symbol"
    ).select("symbol", col("close").alias("last_price"))
    target = col("target_value")
    last_price = col("last_price")
    is_pending = (PRICE_UP.applies() & (target > last_price)) | (
        PRICE_DOWN.applies() & (target < last_price)
    )
    sort_key = when(target > last_price, target).otherwise(0.0 - target)
    rank_window = Window.partitionBy("symbol", "alert_condition").orderBy(
        sort_key, "alert_id"
    )
    return (
        rules.filter(col("is_active") & is_finite(target))
        .join(last_prices, "symbol")
        .filter(is_pending)
        .withColumn("nearness", row_number().over(rank_window))
        .filter(col("nearness") <= count)
        .select(
            "symbol",
            "alert_condition",
            "nearness",
            "alert_id",
            "target_value",
            "last_price",
            pct_change(last_price, target).alias("distance_pct"),
        )
    )
