"""Point-in-time matching of each tick against the rule states in effect at its arrival time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, struct, unix_micros, unix_millis

from tapeline.functions.clock import DAY, floor_to, to_time
from tapeline.operators.rules import (
    TRIGGER_FIELDS,
    edit_sort_keys,
    filter_evaluable_rules,
    rule_fires,
    rule_sign,
    build_rule_states,
)
from tapeline.operators.slices import with_preceding_value
from tapeline.operators.thresholds import firings
from tapeline.operators.ticks import filter_valid_ticks
from tapeline.workspace import materialize

MAX_JOIN_STATES_PER_DAY = 32
ALERT_COLUMNS = ("alert_id", "seq", "symbol", "target_value", "edit_id")


def match_alerts_point_in_time(
    ticks: DataFrame,
    rules: DataFrame,
    edits: DataFrame,
    max_join_states_per_day: int = MAX_JOIN_STATES_PER_DAY,
) -> DataFrame:
    """Return the alerts that should have fired, with the ``edit_id`` of the rule state, if any.

    Each rule state is joined to the ticks of the days on which it was in effect. For a rule with
    more than ``max_join_states_per_day`` states in a day, that join would fan out the same ticks
    many times, so each tick finds its state with an as-of lookup instead.
    """
    ticks = filter_valid_ticks(ticks)
    states = materialize(
        filter_evaluable_rules(build_rule_states(rules, edits)).select(
            "alert_id", *TRIGGER_FIELDS, "edit_id", "edited_at", "valid_to"
        )
    )
    daily_state_counts = states.groupBy("alert_id", _floor_to_day("edited_at")).count()
    high_churn_rules = daily_state_counts.filter(col("count") > max_join_states_per_day)
    if high_churn_rules.isEmpty():
        return _match_by_state_join(ticks, states)
    return _match_by_state_join(
        ticks, states.join(high_churn_rules, "alert_id", "left_anti")
    ).union(
        _match_by_asof_lookup(
            ticks, states.join(high_churn_rules, "alert_id", "left_semi")
        )
    )


def _floor_to_day(column: str) -> Column:
    return floor_to(unix_millis(column), DAY)


def _is_valid_during(start: Column, end: Column) -> Column:
    """Check whether a state's validity interval overlaps ``start`` to ``end``, inclusive."""
    has_started = col("edited_at").isNull() | (col("edited_at") <= end)
    return has_started & (col("valid_to").isNull() | (start < col("valid_to")))


def _match_by_state_join(ticks: DataFrame, states: DataFrame) -> DataFrame:
    is_valid_on_day = _is_valid_during(to_time("day"), to_time(col("day") + DAY))
    return (
        firings(
            ticks.withColumn("day", _floor_to_day("received_at")),
            states,
            ["day"],
            is_valid_on_day,
        )
        .filter(_is_valid_during(col("received_at"), col("received_at")))
        .select(*ALERT_COLUMNS)
    )


def _match_by_asof_lookup(ticks: DataFrame, states: DataFrame) -> DataFrame:
    """Prefilter ticks by each rule's least restrictive target, then as-of join them to its states."""
    rule_keys = ["alert_id", "symbol", "alert_type", "alert_condition"]
    loosest_target = min_by("target_value", rule_sign() * col("target_value")).alias(
        "target_value"
    )
    candidates = firings(ticks, states.groupBy(*rule_keys).agg(loosest_target)).drop(
        "target_value"
    )
    # States get even sort keys and ticks odd ones, so an edit applies to ticks with the same time.
    edit_time_key, edit_tiebreaker = edit_sort_keys()
    timeline = states.select(
        *rule_keys,
        (2 * edit_time_key).alias("step"),
        edit_tiebreaker.alias("seq"),
        struct("target_value", "edit_id", "edited_at", "valid_to").alias("state"),
    ).unionByName(
        candidates.withColumn("step", 2 * unix_micros("received_at") + 1),
        allowMissingColumns=True,
    )
    return (
        with_preceding_value(materialize(timeline), rule_keys, "state", time="step")
        .filter(col("state").isNull())
        .select("*", "preceding_value.*")
        .filter(_is_valid_during(col("received_at"), col("received_at")) & rule_fires())
        .select(*ALERT_COLUMNS)
    )
