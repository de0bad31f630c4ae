"""Streaming alert jobs. Rules are reloaded for every micro-batch, so edits need no restart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tapeline.operators.alerts import first_alerts, match_alerts
from tapeline.operators.messages import serialize_alerts, parse_ticks
from tapeline.operators.rules import normalize_rules
from tapeline.operators.ticks import filter_valid_ticks
from tapeline.sources.topics import FolderTopic
from tapeline.streaming.run import Sink, StreamRun
from tapeline.workspace import cached

RuleLoader = Callable[[], DataFrame]


def start_alerts(
    records: DataFrame, load_rules: RuleLoader, topic: Sink, run: StreamRun
) -> StreamingQuery:
    """Publish an alert for every matching pair of rule and tick.

    If the rules can't be loaded, the query fails and retries the same batch on restart.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        with cached(batch_df):
            if batch_df.isEmpty():
                return {"alerts": 0}
            alerts = match_alerts(batch_df, normalize_rules(load_rules()))
            return {"alerts": topic.append_batch(serialize_alerts(alerts), batch_id)}

    return run.for_each_batch(
        "alerts", filter_valid_ticks(parse_ticks(records)), publish_batch
    )


def start_one_shot_alerts(
    ticks: DataFrame,
    load_rules: RuleLoader,
    outbox: FolderTopic,
    run: StreamRun,
    forward_to: Sink | None = None,
) -> StreamingQuery:
    """Publish one alert per rule, for the first matching tick in arrival order.

    The ``outbox`` also tracks which rules have fired, so state and output are always consistent.
    If ``forward_to`` is set, such as to a Kafka topic, each outbox batch is also written there.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        previous_alerts = outbox.messages().filter(col("batch_id") < batch_id)
        fired_ids = previous_alerts.select(col("key").cast("long").alias("alert_id"))
        pending_rules = normalize_rules(load_rules()).join(
            fired_ids, "alert_id", "left_anti"
        )
        alert_count = outbox.append_batch(
            serialize_alerts(first_alerts(batch_df, pending_rules)), batch_id
        )
        if forward_to is not None:
            published_alerts = outbox.messages().filter(col("batch_id") == batch_id)
            forward_to.append_batch(published_alerts, batch_id)
        return {"alerts": alert_count}

    return run.for_each_batch(
        "one-shot alerts", filter_valid_ticks(ticks), publish_batch
    )
