"""Plans for evaluating alerts over the tick history and maintaining the rule table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators import alerts, cooldown, point_in_time, rules
from tapeline.plans.places import create_table, read_rules, read_ticks
from tapeline.sources.specs import RULES
from tapeline.sources.tables import read_table


def match_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alerts over the full tick history, to backfill after a streaming outage."""
    matches = alerts.match_alerts(
        read_ticks(spark, data_dir), read_rules(spark, data_dir)
    )
    return matches.select(
        "alert_id",
        "seq",
        "user_id",
        *rules.TRIGGER_FIELDS,
        "price",
        "volume",
        "event_ms",
    )


def alerts_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each tick against the rule versions in effect when it was received."""
    ticks = read_ticks(spark, data_dir)
    edits = read_table(spark, data_dir, "alert_edits")
    return point_in_time.match_alerts_point_in_time(
        ticks, read_rules(spark, data_dir), edits
    )


def alert_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert each time the price crosses a target, rather than per tick beyond it."""
    return alerts.price_crossings(
        read_ticks(spark, data_dir), read_rules(spark, data_dir)
    )


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts throttled to at most one per rule every ten minutes."""
    return cooldown.alerts_with_cooldown(
        read_ticks(spark, data_dir), read_rules(spark, data_dir)
    )


def alert_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and when each rule would have fired, including inactive rules."""
    return alerts.backtest_rules(
        read_ticks(spark, data_dir), read_rules(spark, data_dir)
    )


def user_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts into one row per user and day."""
    return alerts.daily_digest(read_ticks(spark, data_dir), read_rules(spark, data_dir))


def alerts_nearest_to_firing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest pending price rules on each side of a symbol's last price."""
    return alerts.nearest_to_firing(
        read_ticks(spark, data_dir), read_rules(spark, data_dir)
    )


def alert_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate rules and rules that cannot fire, with a reason to report to their owners."""
    return rules.audit_rules(read_rules(spark, data_dir), read_ticks(spark, data_dir))


def alert_rules_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all inserts, updates and deletes to the rules and write the resulting table."""
    edits = read_table(spark, data_dir, "alert_edits")
    table = create_table(spark, RULES)
    table.overwrite(rules.apply_edits(read_rules(spark, data_dir), edits))
    return table.read()


def alert_rule_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule versions with their validity periods (SCD Type 2), for auditing past alerts."""
    edits = read_table(spark, data_dir, "alert_edits")
    return rules.build_rule_versions(read_rules(spark, data_dir), edits)
