"""Five-stage pipeline that turns raw documents into a training mix.

Each stage is a function of ``(spark, docs, data_dir)`` and runs on the full output of the previous
stage. All but the last preserve the ``documents`` schema. Handling of nulls, duplicate rows, empty
tables and extra columns follows each stage's underlying operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tapeline.llm.decontamination import drop_contaminated
from tapeline.llm.jaccard import drop_near_duplicates
from tapeline.llm.language_id import fit_language_identifier
from tapeline.llm.mixing import mix_sources
from tapeline.llm.queries import SOURCE_WEIGHTS, read_corpus
from tapeline.llm.scratch import ScratchStore
from tapeline.llm.suffix_dedup import remove_duplicate_substrings


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are not identified as a corpus language.

    The identifier is trained on rows with a ``lang`` label and applied to all rows, labeled or not.
    If no row is labeled, no language can be identified and the result is empty.
    """
    return fit_language_identifier(docs).keep(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each cluster and all rows with a null id.

    Documents are clustered by Jaccard similarity of five-word shingles, with a threshold of 0.8.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, update ``n_chars`` and drop null or blank text."""
    other_columns = struct("*").withField("text", lit("")).alias("row")
    deduped = remove_duplicate_substrings(docs.select(other_columns, "doc_id", "text"))
    row = col("row").withField("text", col("text"))
    row = row.withField("n_chars", length("text").cast("long"))
    return (
        deduped.filter(col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``data_dir``."""
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample by source weight, returning one row per ``copy``. Null counts as its own source."""
    return mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage."""
    docs = read_corpus(spark, data_dir)
    previous_outputs = []
    with ScratchStore(spark) as scratch:
        for _, stage in STAGES:
            docs = scratch.store(stage(spark, docs, data_dir))
            scratch.free(*previous_outputs)
            previous_outputs = [docs]
        scratch.keep(docs)
    return docs
