"""Evaluation, editing, versioning and auditing of user alert rules.

A rule has an ``alert_id`` and the ``RULE_FIELDS``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    isnan,
    lit,
    struct,
    trim,
    unix_micros,
    upper,
    when,
)

from tapeline.operators.merge import get_latest_by_key
from tapeline.operators.slices import (
    running_sum,
    with_preceding_value,
    with_running_aggregates,
    with_time_slices,
)
from tapeline.operators.ticks import filter_valid_ticks
from tapeline.workspace import materialize

TRIGGER_FIELDS = ("symbol", "alert_type", "alert_condition", "target_value")
RULE_FIELDS = ("user_id", *TRIGGER_FIELDS, "is_active")
INITIAL_STATE_ORDER = -(2**61)


class RuleKind(NamedTuple):
    """A kind of rule. It fires when ``sign * measure >= sign * target_value``."""

    alert_type: str
    alert_condition: str
    measure: str
    sign: int

    def applies(self) -> Column:
        """Return a predicate that matches rules of this kind."""
        same_type = col("alert_type") == self.alert_type
        return same_type & (col("alert_condition") == self.alert_condition)


# Supported rule kinds. Any other kind, including VOLUME/DOWN, never fires.
PRICE_UP = RuleKind("PRICE", "UP", "price", 1)
PRICE_DOWN = RuleKind("PRICE", "DOWN", "price", -1)
VOLUME_UP = RuleKind("VOLUME", "UP", "volume", 1)
RULE_KINDS = (PRICE_UP, PRICE_DOWN, VOLUME_UP)


def normalize_rules(df: DataFrame) -> DataFrame:
    """Normalize a stored rules table, renaming the ``id`` and ``condition`` columns if present.

    If the ``is_active`` column is missing, every rule is treated as active.
    """
    rules = df.withColumnsRenamed({"id": "alert_id", "condition": "alert_condition"})
    return (
        rules
        if "is_active" in rules.columns
        else rules.withColumn("is_active", lit(True))
    )


def _has_target() -> Column:
    return col("target_value").isNotNull() & ~isnan("target_value")


def rule_sign() -> Column:
    """Return 1 for an UP rule, -1 for a DOWN rule, and null for an unsupported kind."""
    return coalesce(*(when(kind.applies(), kind.sign) for kind in RULE_KINDS))


def rule_fires() -> Column:
    """Return whether a rule fires, evaluated on a row that joins it to a tick of its symbol."""
    reading = coalesce(
        *(when(kind.applies(), col(kind.measure)) for kind in RULE_KINDS)
    )
    meets_target = rule_sign() * reading >= rule_sign() * col("target_value")
    return meets_target & _has_target() & ~isnan(reading)


def filter_evaluable_rules(rules: DataFrame, active_only: bool = True) -> DataFrame:
    """Keep rules that have a supported kind and a target, excluding inactive ones by default."""
    evaluable_rules = rules.filter(rule_sign().isNotNull() & _has_target())
    return evaluable_rules.filter("is_active") if active_only else evaluable_rules


def apply_edits(rules: DataFrame, edits: DataFrame) -> DataFrame:
    """Idempotently apply an edit log and return the resulting rules with ``changed_at``.

    Only a rule's latest edit is applied, and only if the rule has not changed since. A DELETE
    removes the rule; any other edit kind upserts the full record.
    """
    changes = edits.withColumnRenamed("edited_at", "changed_at")
    records = changes.unionByName(rules, allowMissingColumns=True)
    return (
        get_latest_by_key(records, ["alert_id"], ["changed_at", "edit_id"])
        .filter(~col("edit_kind").eqNullSafe("DELETE"))
        .select("alert_id", *RULE_FIELDS, "changed_at")
    )


def edit_sort_keys() -> tuple[Column, Column]:
    """Return the sort keys for a rule's states: edit time in microseconds and a tie-breaker."""
    edit_time_us = coalesce(unix_micros("edited_at"), lit(INITIAL_STATE_ORDER))
    return edit_time_us, coalesce("edit_id", lit(0))


def build_rule_states(rules: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each rule's state history, with each state's originating edit and ``valid_to``.

    The initial state comes from ``rules``; it has a ``created_at`` but no ``edit_id`` or
    ``edited_at``.
    """
    records = rules.unionByName(edits.distinct(), allowMissingColumns=True)
    edit_time_us, tie_breaker = edit_sort_keys()
    reversed_records = records.withColumns(
        {"step": -edit_time_us, "turn": bitwise_not(tie_breaker)}
    )
    return (
        with_preceding_value(
            materialize(reversed_records),
            ["alert_id"],
            "edited_at",
            time="step",
            tie="turn",
        )
        .filter(~col("edit_kind").eqNullSafe("DELETE"))
        .withColumnRenamed("preceding_value", "valid_to")
        .select(
            "alert_id", *RULE_FIELDS, "created_at", "edit_id", "edited_at", "valid_to"
        )
    )


def build_rule_versions(rules: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each rule's versions, numbered from 1, with their validity periods (SCD Type 2)."""
    edit_time_us, tie_breaker = edit_sort_keys()
    states = build_rule_states(rules, edits).withColumns(
        {"step": edit_time_us, "turn": tie_breaker}
    )
    sliced = with_time_slices(materialize(states), "step", "turn")
    numbered = with_running_aggregates(
        sliced, ["alert_id"], ["step", "turn"], count=running_sum(lit(1))
    )
    return numbered.select(
        "alert_id",
        col("count").cast("int").alias("version_no"),
        *RULE_FIELDS,
        coalesce("edited_at", "created_at").alias("valid_from"),
        "valid_to",
    )


def audit_rules(rules: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return each rule's ``status``: the first reason it cannot fire or is redundant, else 'ok'."""
    traded_symbols = filter_valid_ticks(ticks).select("symbol").distinct()
    dedup_key = struct("user_id", *TRIGGER_FIELDS)
    original_ids = (
        rules.filter(col("is_active") & col("user_id").isNotNull())
        .groupBy(dedup_key.alias("wording"))
        .agg(F.min("alert_id").alias("original_id"))
    )
    status = (
        when(~col("is_active").eqNullSafe(True), "inactive")
        .when(rule_sign().isNull(), "unsupported")
        .when(~_has_target(), "no_target")
        .when(
            col("as_written").isNull() & col("tidied").isNotNull(), "misspelled_symbol"
        )
        .when(col("as_written").isNull(), "unknown_symbol")
        .when(col("original_id") < col("alert_id"), "duplicate")
        .otherwise("ok")
    )
    return (
        rules.join(original_ids, dedup_key == col("wording"), "left")
        .join(
            traded_symbols.toDF("as_written"),
            col("symbol") == col("as_written"),
            "left",
        )
        .join(
            traded_symbols.toDF("tidied"),
            upper(trim("symbol")) == col("tidied"),
            "left",
        )
        .select("alert_id", status.alias("status"))
    )
