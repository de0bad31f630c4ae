"""Weak supervision: estimate the accuracy of heuristic labeling rules without ground truth.

Each rule votes that a text is good or bad, or abstains. True quality is a latent variable, and each
rule has separate accuracies on good and bad texts. Expectation-maximization (EM) estimates these
from the agreement between rules (Dawid and Skene, "Maximum likelihood estimation of observer
error-rates", 1979). EM only needs the document count for each vote pattern, so a single aggregation
of at most ``3 ** len(rules)`` rows covers the whole corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 13
MAX_ITERATIONS = 500
TOLERANCE = 1e-9
# Priors: most texts are good, good texts rarely fail a rule, and bad texts fail only some rules.
# The prior's pseudo-count is PRIOR_SHARE of the corpus plus PRIOR_DOCUMENTS, which keeps the latent
# classes aligned with quality even when the corpus contains only one class.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ON_GOOD = 0.98
PRIOR_ON_BAD = 0.4
PRIOR_SHARE, PRIOR_DOCUMENTS = 0.02, 20


@dataclass(frozen=True)
class LabelingRule:
    """A threshold rule on ``measure``, a SQL expression over the text signals.

    The rule votes good at or beyond the ``good`` threshold and bad at or beyond the ``bad``
    threshold, whichever order they are in. It abstains between the thresholds, when the measure is
    null, and on texts shorter than ``min_words``.
    """

    name: str
    measure: str
    good: float
    bad: float
    min_words: int = 1

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        score = (expr(self.measure) - self.bad) / (self.good - self.bad)
        abstain_if_short = when(col("n_words") < self.min_words, ABSTAIN)
        return (
            abstain_if_short.when(score >= 1, GOOD)
            .when(score <= 0, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    LabelingRule("symbols", "n_symbols / n_words", good=0.02, bad=0.1, min_words=5),
    LabelingRule("letters", "n_letters / word_chars", good=0.88, bad=0.8, min_words=5),
    LabelingRule(
        "letterless_words", "n_letterless_words / n_words", good=0.05, bad=0.2
    ),
    LabelingRule(
        "marked_words", "n_marked_words / n_words", good=0.05, bad=0.2, min_words=5
    ),
    LabelingRule(
        "shouting", "n_shouted_words / n_words", good=0.05, bad=0.25, min_words=5
    ),
    LabelingRule(
        "function_words", "n_short_words / n_words", good=0.2, bad=0.1, min_words=30
    ),
    LabelingRule(
        "sentences", "n_sentences / n_words", good=0.03, bad=0.015, min_words=80
    ),
    LabelingRule(
        "repeated_passages", "n_repeat_words / n_words", good=0.1, bad=0.3, min_words=16
    ),
    LabelingRule("repeated_lines", "n_dup_lines / n_lines", good=0.1, bad=0.3),
    LabelingRule("stutter", "n_stutters / n_words", good=0.05, bad=0.2, min_words=10),
    # Heaps' law: the vocabulary of prose grows roughly as this power of its length.
    LabelingRule(
        "variety",
        "n_distinct_words / pow(n_words, 0.8)",
        good=1.0,
        bad=0.7,
        min_words=10,
    ),
)


def rule_votes(rules: Sequence[LabelingRule]) -> Column:
    """Return the rules' votes as an array column. Requires the text signal columns."""
    return array(*(rule.vote() for rule in rules))


@dataclass
class LabelModel:
    """The class prior and each rule's accuracy on good and bad texts, excluding abstentions."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    @classmethod
    def fit(
        cls, signals: DataFrame, rules: Sequence[LabelingRule] = RULES
    ) -> LabelModel:
        """Fit the model on all rows of ``signals``, which must have the text signal columns."""
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"there must be 1 to {MAX_RULES} rules")
        counts = signals.groupBy(rule_votes(rules).alias("votes")).count().toArrow()
        patterns = (
            counts["votes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(rules))
        )
        order = np.lexsort(patterns.T)
        return cls.of_patterns(patterns[order], counts["count"].to_numpy()[order])

    @classmethod
    def of_patterns(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model with EM from vote patterns and their document counts."""
        pseudo_count = PRIOR_DOCUMENTS + PRIOR_SHARE * counts.sum()
        prior_accuracies = (
            np.full(patterns.shape[1], value) for value in (PRIOR_ON_GOOD, PRIOR_ON_BAD)
        )
        model = cls(PRIOR_GOOD_SHARE, *prior_accuracies)

        def estimate_accuracy(
            class_counts: np.ndarray, label: int, prior: float
        ) -> np.ndarray:
            n_correct = class_counts @ (patterns == label)
            n_votes = class_counts @ (patterns != ABSTAIN)
            return (n_correct + pseudo_count * prior) / (n_votes + pseudo_count)

        posterior = np.zeros(len(counts))
        for _ in range(MAX_ITERATIONS):
            prior_log_odds, good_weights, bad_weights = model._log_odds()
            log_odds = (
                prior_log_odds
                + (patterns == GOOD) @ good_weights
                + (patterns == BAD) @ bad_weights
            )
            posterior, prev_posterior = 1 / (1 + np.exp(-log_odds)), posterior
            if np.allclose(posterior, prev_posterior, rtol=0, atol=TOLERANCE):
                break
            good_counts = counts * posterior
            model = cls(
                (good_counts.sum() + pseudo_count * PRIOR_GOOD_SHARE)
                / (counts.sum() + pseudo_count),
                estimate_accuracy(good_counts, GOOD, PRIOR_ON_GOOD),
                estimate_accuracy(counts - good_counts, BAD, PRIOR_ON_BAD),
            )
        return model

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds and each rule's good and bad vote log-likelihood ratios."""
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        good_ratios = self.on_good / (1 - self.on_bad)
        bad_ratios = (1 - self.on_good) / self.on_bad
        return prior_log_odds, np.log(good_ratios), np.log(bad_ratios)

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its votes."""
        prior_log_odds, good_weights, bad_weights = self._log_odds()
        vote_weights = (
            when(votes[i] == GOOD, good_weight)
            .when(votes[i] == BAD, bad_weight)
            .otherwise(0.0)
            for i, (good_weight, bad_weight) in enumerate(
                zip(good_weights.tolist(), bad_weights.tolist())
            )
        )
        return 1 / (1 + exp(-sum(vote_weights, lit(float(prior_log_odds)))))
