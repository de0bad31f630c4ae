"""Language identification using logistic regression on TF-IDF weighted character n-grams.

Document frequencies are computed over all labelled documents. The weights are trained on a bounded
sample with follow-the-regularised-leader (FTRL), whose L1 penalty keeps them sparse. Probabilities
are then calibrated by temperature scaling on a held-out part of the sample.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, map_from_arrays

from tapeline.llm.documents import (
    CHUNK_BYTES,
    nest_columns,
    uniform,
    unnest_columns,
    sanitized_text,
    with_text_metrics,
)
from tapeline.llm.linear import Ftrl, CsrMatrix, fit_on_sample, softmax
from tapeline.llm.texts import TextBatch, iter_chunk_slices

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Map ASCII digits, punctuation and control characters to spaces; they carry little language signal.
NON_ALPHA_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
EXCERPT_CHARACTERS = (8, 200)
CALIBRATION_STRIDE = 5
TEMPERATURES = 2 ** np.arange(-3, 3.01, 0.125)


@dataclass
class LanguageIdentifier:
    """A fitted model whose size depends on the number of languages and features, not the corpus."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its probability ``score``, based only on each row's full text.

        A text that is null or has no letters gets ``und`` with a score of 0, as does every text if
        the model had no training data. Ties go to the language that sorts first. Every row is
        scored, including duplicates, and empty input returns an empty result. Input columns are
        preserved unless an output column has the same name.
        """
        return with_text_metrics(docs, self._judge, "lang_pred string, score double")

    def keep(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: Collection[str] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` with a score of at least ``min_score``.

        ``languages`` defaults to all of the model's languages. Rows are returned unchanged.
        """
        predictions = self.predict(nest_columns(docs, text=col("text")))
        is_target_language = col("lang_pred").isin(
            *(self.languages if languages is None else languages)
        )
        return unnest_columns(
            predictions.filter(is_target_language & (col("score") >= min_score))
        )

    def _judge(self, texts: pa.Array) -> dict[str, np.ndarray]:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            probs = softmax(_tf_idf(texts, self.idf).times(self.weights))
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            labels[has_letters] = np.array(self.languages, object)[
                probs[has_letters].argmax(axis=1)
            ]
            scores[has_letters] = probs[has_letters].max(axis=1)
        return {"lang_pred": labels, "score": scores}


def fit_language_identifier(
    docs: DataFrame, sample_rows: int = 4_000, learner: Ftrl = Ftrl(), seed: int = 0
) -> LanguageIdentifier:
    """Train a model on the rows with a non-null ``lang`` and a non-empty ``text``.

    The weights are fitted on a sample of at most ``sample_rows`` rows, roughly balanced across
    languages.
    """
    labelled_df = docs.select(
        "doc_id", sanitized_text().alias("text"), col("lang").cast("string")
    )
    labelled_df = labelled_df.filter(isnotnull("lang") & (col("text") != ""))
    language_counts = dict(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(language_counts)
    frequencies = _document_frequencies(labelled_df)
    idf = (1 + np.log((1 + sum(language_counts.values())) / (1 + frequencies))).astype(
        np.float32
    )
    if not languages:
        return LanguageIdentifier(
            languages, idf, np.zeros((0, NUM_FEATURES), np.float32)
        )

    sampling_rates = [
        sample_rows / len(languages) / language_counts[language]
        for language in languages
    ]
    sampling_rate = map_from_arrays(lit(languages), lit(sampling_rates))[col("lang")]
    randomized_df = labelled_df.select(
        "text", "lang", uniform("doc_id", "text", seed=seed).alias("draw")
    )
    sample_df = randomized_df.withColumn("draw", col("draw") / sampling_rate).filter(
        col("draw") < 1
    )

    def fit_weights(sample: pa.Table) -> np.ndarray:
        full_texts = sample["text"].combine_chunks()
        texts = pa.concat_arrays([full_texts, _sample_excerpts(full_texts, seed)])
        features = CsrMatrix.of_texts(texts, lambda chunk: _tf_idf(chunk, idf))
        labels = np.tile(pc.index_in(sample["lang"], pa.array(languages)).to_numpy(), 2)
        targets = np.eye(len(languages))[labels]
        is_holdout = np.tile(_calibration_mask(labels[: len(full_texts)]), 2)
        train_idx = np.flatnonzero(~is_holdout)
        holdout_idx = np.flatnonzero(is_holdout)
        weights = learner.fit(
            features.take(train_idx), targets[train_idx], NUM_FEATURES, seed
        )
        return weights / fit_temperature(
            features.take(holdout_idx).times(weights), targets[holdout_idx]
        )

    shape = (len(languages), NUM_FEATURES)
    weights = fit_on_sample(
        sample_df, ["draw", "lang"], sample_rows, fit_weights, shape
    )
    return LanguageIdentifier(languages, idf, weights)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the softmax temperature with the lowest cross-entropy, or 1 if there are no examples.

    Label smoothing adds one pseudo-count; without it, perfectly classified examples would push the
    probabilities to 0 and 1.
    """
    num_examples, num_classes = targets.shape
    if not num_examples:
        return 1.0
    smoothed_targets = (targets * num_examples + 1 / num_classes) / (num_examples + 1)
    candidate_probs = (
        np.maximum(softmax(logits / temperature), np.finfo(float).tiny)
        for temperature in TEMPERATURES
    )
    return float(
        TEMPERATURES[
            np.argmax(
                [(smoothed_targets * np.log(probs)).sum() for probs in candidate_probs]
            )
        ]
    )


def _calibration_mask(labels: np.ndarray) -> np.ndarray:
    """Hold out every fifth document of each language, always leaving its first few for training."""
    is_holdout = np.zeros(len(labels), bool)
    for label in np.unique(labels):
        is_holdout[
            np.flatnonzero(labels == label)[
                CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
            ]
        ] = True
    return is_holdout


def _sample_excerpts(texts: pa.Array, seed: int) -> pa.Array:
    """Sample a short excerpt of each text for augmentation; short texts are harder to classify."""
    rng = np.random.default_rng(seed)
    lengths = np.exp(rng.uniform(*np.log(EXCERPT_CHARACTERS), len(texts))).astype(int)
    starts = rng.integers(np.maximum(pc.utf8_length(texts).to_numpy() - lengths, 0) + 1)
    spans = zip(texts, starts, starts + lengths)
    return pa.array([text.as_py()[start:end] for text, start, end in spans], texts.type)


def _count_ngrams(texts: pa.Array) -> CsrMatrix:
    """Count the hashed character n-grams in each text, after padding it with a space on each side."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    padded = pc.binary_join_element_wise("", lowercased, "", " ")
    utf32_bytes = (
        TextBatch(padded)
        .data.tobytes()
        .translate(NON_ALPHA_TO_SPACE)
        .decode()
        .encode("utf-32-le")
    )
    code_points = np.frombuffer(utf32_bytes, np.uint32)
    lengths = pc.utf8_length(padded).to_numpy()
    index_dtype = np.result_type(
        np.min_scalar_type(len(texts) << FEATURE_BITS), np.uint32
    )
    row_bits = np.repeat(
        np.arange(len(texts), dtype=index_dtype) << FEATURE_BITS, lengths
    )

    flat_indices = []
    hashes = np.ones(len(code_points), np.uint32)
    is_blank = np.ones(len(code_points), bool)
    for offset in range(min(MAX_NGRAM_LENGTH, len(code_points))):
        num_ngrams = len(code_points) - offset
        hashes = (hashes[:num_ngrams] ^ code_points[offset:]) * HASH_MULTIPLIER
        is_blank = is_blank[:num_ngrams] & (code_points[offset:] == ord(" "))
        is_valid = (row_bits[:num_ngrams] == row_bits[offset:]) & ~is_blank
        flat_indices.append(
            (row_bits[:num_ngrams] | hashes >> (32 - FEATURE_BITS))[is_valid]
        )
    return CsrMatrix.of_counts(np.concatenate(flat_indices), len(texts), FEATURE_BITS)


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> CsrMatrix:
    counts = _count_ngrams(texts)
    return counts.unit_length((1 + np.log(counts.values)) * idf.take(counts.columns))


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], CHUNK_BYTES):
                doc_counts += np.bincount(
                    _count_ngrams(batch["text"][chunk_slice]).columns,
                    minlength=NUM_FEATURES,
                )
        features = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            [features, doc_counts[features]], ["feature", "documents"]
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "feature long, documents long"
    )
    total_counts = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    frequencies = np.zeros(NUM_FEATURES, np.int64)
    frequencies[total_counts["feature"].to_numpy()] = total_counts[
        "documents"
    ].to_numpy()
    return frequencies
