"""Quality filtering by weighted rule votes, rather than requiring every rule to pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tapeline.llm.text_signals import with_text_signals
from tapeline.llm.weak_labels import BAD, RULES, LabelModel, LabelingRule, rule_votes
from tapeline.reporting import log_metrics
from tapeline.workspace import materialize


def score_with_rules(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = RULES,
    min_quality: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Return each row's ``doc_id``, text signals, quality score and filter decision.

    ``quality`` is the posterior probability that a text is good, with rule accuracies estimated
    from all rows. ``objections`` lists the rules that voted ``BAD``. ``base_failed`` is true if the
    text has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of its words are in
    repeated n-grams. ``kept`` is true if it passes both checks and ``quality >= min_quality``.

    Null or blank texts have no words, so every rule abstains. Long texts are not truncated. Rows
    with null or duplicate ids are counted and scored like any other. Empty input gives empty
    output, and other columns are ignored.
    """
    signals_df = materialize(
        with_text_signals(docs.select("doc_id", "text")).drop("text")
    )
    model = LabelModel.fit(signals_df, rules)
    for rule, on_good, on_bad in zip(rules, model.on_good, model.on_bad):
        log_metrics(
            "quality_rules",
            rule=rule.name,
            on_good=round(on_good, 4),
            on_bad=round(on_bad, 4),
        )

    votes, n_words = col("votes"), col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * n_words
    rule_names = lit([rule.name for rule in rules])
    return (
        signals_df.withColumn("votes", rule_votes(rules))
        .withColumn("base_failed", (n_words < min_words) | too_repetitive)
        .withColumn("quality", model.posterior(votes))
        .withColumn("kept", ~col("base_failed") & (col("quality") >= min_quality))
        .withColumn("objections", F.filter(rule_names, lambda _, i: votes[i] == BAD))
        .drop("votes")
    )
