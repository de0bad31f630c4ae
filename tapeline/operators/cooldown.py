"""Alert throttling: suppress a rule's firings for a cooldown period after each alert it sends.

Individual firings are never materialized as rows. A symbol's readings are partitioned into time
blocks, and all its rules search a shared copy of each block for their next firing. Whether a firing
is sent depends on the previous alert, and so on the entire history. The blocks are still processed
in parallel, in three stages:

1. In each block, map every possible first alert of a rule to the resulting last alert.
2. Scan each rule's blocks in order to find its ready time (cooldown expiry) at the start of each.
3. Use those ready times to emit each block's alerts and count the firings between them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnan,
    lead,
    lit,
    struct,
)

from tapeline.functions.clock import MINUTE, floor_to, to_time
from tapeline.operators.lookup import LookupTable
from tapeline.operators.rules import (
    RULE_KINDS,
    TRIGGER_FIELDS,
    filter_evaluable_rules,
    rule_sign,
)
from tapeline.operators.ticks import filter_timestamped_ticks
from tapeline.workspace import materialize

COOLDOWN_MS = 10 * MINUTE
COOLDOWNS_PER_BLOCK = 72
INITIAL_READY_MS = -(2**63)
RULE_GROUP_KEYS = ["symbol", "alert_type", "alert_condition"]
BLOCK_KEYS = [*RULE_GROUP_KEYS, "block"]


def alerts_with_cooldown(
    ticks: DataFrame, rules: DataFrame, cooldown_ms: int = COOLDOWN_MS
) -> DataFrame:
    """Return the alerts sent by active rules when each waits ``cooldown_ms`` after sending one.

    ``suppressed_count`` is the number of firings suppressed before the rule's next alert. Rules
    that differ only by owner are deduplicated into one ``trigger`` and evaluated once.
    """
    if cooldown_ms <= 0:
        raise ValueError("the cooldown must be positive")
    rules = filter_evaluable_rules(rules).select(
        col("alert_id").cast("long"), *TRIGGER_FIELDS
    )
    triggers = (
        rules.groupBy(*TRIGGER_FIELDS)
        .agg(F.min("alert_id").alias("trigger"))
        .withColumn("bar", rule_sign() * col("target_value"))
    )
    readings = materialize(
        _get_matching_readings(filter_timestamped_ticks(ticks), triggers, cooldown_ms)
    )
    block_maxima = LookupTable(
        readings.groupBy(*BLOCK_KEYS).agg(F.max("height").alias("peak")),
        RULE_GROUP_KEYS,
    )
    fired_triggers = block_maxima.join(triggers, "trigger").filter(
        col("peak") >= col("bar")
    )

    def apply_per_block(
        block_triggers: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        # Re-alias the columns to avoid ambiguity, since both sides of the cogroup share a source.
        block_triggers = block_triggers.select(
            *(col(name).alias(name) for name in block_triggers.columns)
        )
        cogrouped = readings.groupBy(*BLOCK_KEYS).cogroup(
            block_triggers.groupBy(*BLOCK_KEYS)
        )
        return cogrouped.applyInArrow(
            lambda block, trigger_table: func(block, trigger_table, cooldown_ms), schema
        )

    spans = apply_per_block(
        fired_triggers,
        _compute_block_spans,
        "trigger long, block long, firsts binary, lasts binary",
    )
    sorted_spans = spans.repartition("trigger").sortWithinPartitions("trigger", "block")
    ready_times = sorted_spans.mapInArrow(
        _propagate_ready_times, "trigger long, block long, ready long"
    )
    segments = apply_per_block(
        fired_triggers.join(ready_times, ["trigger", "block"]),
        _split_firings_at_alerts,
        "trigger long, event_ms long, seq long, is_sent boolean, firings long",
    )
    rule_to_trigger = rules.join(triggers, list(TRIGGER_FIELDS)).select(
        "alert_id", "trigger"
    )
    sent_alerts = _with_suppressed_counts(segments).join(rule_to_trigger, "trigger")
    return sent_alerts.select("alert_id", "seq", "event_time", "suppressed_count")


def _get_matching_readings(
    ticks: DataFrame, triggers: DataFrame, cooldown_ms: int
) -> DataFrame:
    """Return the distinct readings that match at least one rule.

    ``height`` is the signed measure, which is compared with a rule's signed threshold, ``bar``.
    """
    measure_structs = (
        struct(
            lit(kind.alert_type).alias("alert_type"),
            lit(kind.alert_condition).alias("alert_condition"),
            (kind.sign * col(kind.measure)).alias("height"),
        )
        for kind in RULE_KINDS
    )
    readings = ticks.select(
        "symbol", "event_ms", "seq", inline(array(*measure_structs))
    )
    min_thresholds = LookupTable(
        triggers.groupBy(*RULE_GROUP_KEYS).agg(F.min("bar").alias("bar")),
        RULE_GROUP_KEYS,
    )
    return (
        min_thresholds.join(readings, "seq")
        .filter((col("height") >= col("bar")) & ~isnan("height"))
        .groupBy(*RULE_GROUP_KEYS, "event_ms", "height")
        .agg(F.min("seq").alias("seq"), count("*").alias("firings"))
        .withColumn("block", floor_to("event_ms", COOLDOWNS_PER_BLOCK * cooldown_ms))
    )


def _iter_trigger_firings(
    block: pa.Table, triggers: pa.Table
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each trigger with the times, sequence numbers and counts of its firings.

    Triggers are sorted by ascending threshold, so each only filters the previous one's firings.
    """
    block = block.sort_by([("event_ms", "ascending"), ("seq", "ascending")])
    values = block["height"].to_numpy()
    firings = np.array(
        [block[name].to_numpy() for name in ("event_ms", "seq", "firings")]
    )
    for trigger in triggers.sort_by("bar").to_pylist():
        meets_threshold = values >= trigger["bar"]
        if not meets_threshold.all():
            values = values[meets_threshold]
            firings = firings.compress(meets_threshold, axis=1)
        yield trigger, firings


def _compute_block_spans(
    block: pa.Table, triggers: pa.Table, cooldown_ms: int
) -> pa.Table:
    """Map each trigger's possible first alerts (``firsts``) to its final ready times (``lasts``).

    When several first alerts lead to the same last alert, only the latest is kept.
    """
    spans = []
    for trigger, (times, _, _) in _iter_trigger_firings(block, triggers):
        first_times = last_times = np.unique(
            times[: times.searchsorted(trigger["block"] + cooldown_ms) + 1]
        )
        while (
            next_indices := times.searchsorted(last_times + cooldown_ms)
        ).min() < len(times):
            last_times = np.where(
                next_indices < len(times),
                times.take(next_indices, mode="clip"),
                last_times,
            )
            keep_mask = np.append(last_times[:-1] != last_times[1:], True)
            first_times = first_times[keep_mask]
            last_times = last_times[keep_mask]
        serialized_times = {
            "firsts": first_times.tobytes(),
            "lasts": (last_times + cooldown_ms).tobytes(),
        }
        spans.append(
            {
                "trigger": trigger["trigger"],
                "block": trigger["block"],
                **serialized_times,
            }
        )
    return pa.Table.from_pylist(spans)


def _propagate_ready_times(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Scan each trigger's spans in order and emit its ``ready`` time at the start of each block."""
    current_trigger, ready_ms = None, INITIAL_READY_MS
    for batch in batches:
        ready_times = []
        for span in batch.to_pylist():
            if span["trigger"] != current_trigger:
                current_trigger = span["trigger"]
                ready_ms = INITIAL_READY_MS
            ready_times.append(ready_ms)
            first_times, expiry_times = (
                np.frombuffer(span[name], np.int64) for name in ("firsts", "lasts")
            )
            if ready_ms <= first_times[-1]:
                ready_ms = expiry_times[first_times.searchsorted(ready_ms)]
        yield batch.select(["trigger", "block"]).append_column(
            "ready", pa.array(ready_times, "int64")
        )


def _split_firings_at_alerts(
    block: pa.Table, triggers: pa.Table, cooldown_ms: int
) -> pa.Table:
    """Split each trigger's firings into segments at its sent alerts.

    The first segment may start with a suppressed firing.
    """
    segment_tables = []
    for trigger, (times, seqs, counts) in _iter_trigger_firings(block, triggers):
        start_indices, ready_ms = [0], trigger["ready"]
        while (alert_index := times.searchsorted(ready_ms)) < len(times):
            start_indices.append(alert_index)
            ready_ms = times[alert_index] + cooldown_ms
        start_indices = np.unique(start_indices)
        columns = {
            "trigger": np.full(len(start_indices), trigger["trigger"]),
            "event_ms": times[start_indices],
            "seq": seqs[start_indices],
            "is_sent": times[start_indices] >= trigger["ready"],
            "firings": np.add.reduceat(counts, start_indices),
        }
        segment_tables.append(pa.table(columns))
    return pa.concat_tables(segment_tables).combine_chunks()


def _with_suppressed_counts(segments: DataFrame) -> DataFrame:
    """Return the sent alerts, each with the number of firings suppressed before the next.

    A trigger has few segments, so the window partitions stay small.
    """
    trigger_window = Window.partitionBy("trigger").orderBy("event_ms")
    prior_firings = F.sum("firings").over(trigger_window) - col("firings")
    total_firings = F.sum("firings").over(Window.partitionBy("trigger"))
    firings_until_next = coalesce(lead("earlier").over(trigger_window), "all") - col(
        "earlier"
    )
    return (
        segments.withColumns({"earlier": prior_firings, "all": total_firings})
        .filter("is_sent")
        .withColumns(
            {
                "event_time": to_time("event_ms"),
                "suppressed_count": firings_until_next - 1,
            }
        )
    )
