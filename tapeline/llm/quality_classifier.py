"""A text quality classifier trained with weak supervision.

Overlapping labeling rules vote on the whole corpus, and ``weak_labels`` converts their votes into
the probability that a text is good. Those soft labels train a linear model on hashed word and
word-shape features. The model needs no rules at inference time, so it can also score texts on
which every rule abstains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapeline.llm.arrays import mix64
from tapeline.llm.documents import uniform, sanitized_text, with_text_metrics
from tapeline.llm.linear import Ftrl, CsrMatrix, fit_on_sample, softmax
from tapeline.llm.text_signals import Words, with_text_signals
from tapeline.llm.weak_labels import RULES, LabelModel, LabelingRule, rule_votes

FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
REPEAT_WINDOW = 3
MAX_SHAPE_LENGTH = 15
LEARNER = Ftrl(rate=0.5, l1=0.02, epochs=4)


@dataclass
class QualityScorer:
    """A fitted quality model with one row of hashed feature weights per class (bad, good)."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add ``score``, the probability that a text is good, and ``kept`` (``score >= min_score``).

        Null or blank texts score 0, and long texts are not truncated. If the model is untrained,
        all other texts score 0.5. Every row is scored, including duplicates, and empty input gives
        empty output. Other columns are preserved unless an output column has the same name.
        """

        def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            features = _extract_features(texts)
            scores = np.where(
                features.sizes > 0, softmax(features.times(self.weights))[:, 1], 0
            )
            return {"score": scores, "kept": scores >= min_score}

        return with_text_metrics(docs, score_batch, "score double, kept boolean")


def fit_quality_scorer(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = RULES,
    sample_rows: int = 6_000,
    learner: Ftrl = LEARNER,
    seed: int = 0,
) -> QualityScorer:
    """Estimate rule accuracies on all rows, then train on at most ``sample_rows`` rows."""
    sample_key = uniform("doc_id", "text", seed=seed).alias("draw")
    texts_df = docs.select(sanitized_text().alias("text"), sample_key)
    label_model = LabelModel.fit(with_text_signals(texts_df.select("text")), rules)
    sampled_df = texts_df.filter(col("draw") * texts_df.count() < sample_rows)
    votes_df = with_text_signals(sampled_df).withColumn("votes", rule_votes(rules))
    train_df = votes_df.select(
        "text", "draw", label_model.posterior(col("votes")).alias("good")
    )

    def fit_weights(table: pa.Table) -> np.ndarray:
        p_good = table["good"].to_numpy()
        features = CsrMatrix.of_texts(table["text"].combine_chunks(), _extract_features)
        return learner.fit(
            features, np.column_stack([1 - p_good, p_good]), NUM_FEATURES, seed
        )

    return QualityScorer(
        label_model,
        fit_on_sample(train_df, ["draw"], sample_rows, fit_weights, (2, NUM_FEATURES)),
    )


def _extract_features(column: pa.Array) -> CsrMatrix:
    """Build hashed features from each word's identity, shape, length and ending, and repetition."""
    words = Words(column)
    starts = words.spans.starts
    ends = words.spans.ends
    first_class, middle_class, last_class = (
        words.kinds[positions].astype(np.int64)
        for positions in (starts, (starts + ends) // 2, ends - 1)
    )
    word_features = (
        first_class << 8 | middle_class << 4 | last_class,
        np.minimum(ends - starts, MAX_SHAPE_LENGTH) << 4 | last_class,
        2 * words.stutters() + words.in_repeats(REPEAT_WINDOW),
    )
    hashes = [
        words.hashes,
        *(
            mix64(feature << 2 | namespace)
            for namespace, feature in enumerate(word_features)
        ),
    ]
    row_prefix = words.row.astype(np.uint64) << FEATURE_BITS
    cell_keys = np.concatenate(
        [row_prefix | hashed >> (64 - FEATURE_BITS) for hashed in hashes]
    )
    counts = CsrMatrix.of_counts(cell_keys, len(column), FEATURE_BITS)
    return counts.unit_length(np.sqrt(counts.values))
