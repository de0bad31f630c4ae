"""Corpus operators with their production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from tapeline.llm import warc
from tapeline.llm.capture_index import build_capture_index
from tapeline.llm.decontamination import flag_contamination
from tapeline.llm.jaccard import find_similar_groups
from tapeline.llm.language_id import fit_language_identifier
from tapeline.llm.mixing import plan_mix
from tapeline.llm.pitman_yor import score_documents
from tapeline.llm.quality_classifier import fit_quality_scorer
from tapeline.llm.quality_rules import score_with_rules
from tapeline.llm.suffix_dedup import remove_duplicate_substrings
from tapeline.llm.token_counts import count_tokens, resolve_tokenizer_path
from tapeline.sources.tables import get_table_path
from tapeline.workspace import materialize, new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through deduplicated WARC archives and return their capture index entries."""
    archives = warc.write_archives(
        read_corpus(spark, data_dir, "pages"), new_scratch_path(spark, "warc")
    )
    index_df = build_capture_index(
        warc.resolve_revisits(materialize(warc.read_archives(archives)))
    )
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index_df.select(*record_cols, "url_key", "capture_no", "index_position")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.9 on three-word shingles."""
    return find_similar_groups(
        _read_texts(spark, data_dir), shingle_words=3, threshold=0.9
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report each one's largest overlap."""
    benchmark_df = read_corpus(spark, data_dir, "benchmark")
    return flag_contamination(_read_texts(spark, data_dir), benchmark_df).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on 90% of the documents."""
    return score_documents(_read_texts(spark, data_dir), held_out=_in_fold(0, 10))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    counts_df = count_tokens(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
    )
    return counts_df.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    held_out = _in_fold(2, 4)
    model = fit_language_identifier(read_corpus(spark, data_dir).filter(~held_out))
    predictions_df = model.predict(_read_texts(spark, data_dir))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a weakly supervised classifier and flag whether it is kept."""
    texts_df = _read_texts(spark, data_dir)
    return fit_quality_scorer(texts_df).score(texts_df).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text counts and the result of the weighted quality rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored_df = score_with_rules(_read_texts(spark, data_dir))
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; report counts and a digest of the rest."""
    deduped_df = remove_duplicate_substrings(
        _read_texts(spark, data_dir), min_bytes=50, whole_characters=False
    )
    kept_text = coalesce("text", lit(b""))
    zero = lit(0).cast("long")
    n_removed = aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduped_df.select(
        "doc_id",
        (length(kept_text) + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2(kept_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the same size as the corpus."""
    plan_df = plan_mix(read_corpus(spark, data_dir), SOURCE_WEIGHTS)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
