"""Test source mixing against reference target allocation and Pareto sampling by a full per-source sort."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tapeline.llm import queries
from tapeline.llm.documents import uniform
from tapeline.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    data_dir,
    table,
    with_conflicting_columns,
    split_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def compute_target_sizes(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]
    return targets


def compute_pareto_copies(docs):
    base_copies, remaining_budget = divmod(docs[0].target, docs[0].source_size)
    scale = remaining_budget / sum(math.log1p(doc.size) * doc.size for doc in docs)

    def odds_ratio(doc):
        inclusion_prob = min(1, scale * math.log1p(doc.size))
        return (
            doc.draw / (1 - doc.draw) * (1 - inclusion_prob) / inclusion_prob
            if inclusion_prob
            else math.inf
        )

    for doc in sorted(docs, key=odds_ratio):
        yield doc.doc_id, base_copies + (doc.size / 2 <= remaining_budget)
        remaining_budget -= doc.size


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_targets_and_copies_match_reference(spark, configure, broadcast_bytes):
    configure({"spark.tapeline.broadcastBytes": broadcast_bytes})
    rng = random.Random(1)
    sources = (
        ["hot"] * 600 + ["Z"] * 90 + ["é"] * 3 + [""] * 60 + ["￿", "😀", None] * 50
    )
    rows = [(n, "w " * rng.randint(1, 300), source) for n, source in enumerate(sources)]
    rows += [(2000 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(3000, None, "void"), (None, "long " * 20_000, "hot")]
    docs = with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "size", "rank", "weight", "copies"
    )
    result = plan_mix(
        docs.withColumn("draw", uniform("doc_id", "text")), (1, 2, 3)
    ).collect()

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    assert {row.source: row.source_size for row in result} == sizes
    assert {row.source: row.target for row in result} == pytest.approx(
        compute_target_sizes(sizes)
    )
    expected = {row.doc_id: 0 for row in result}
    for source in +sizes:
        expected |= dict(
            compute_pareto_copies(
                [row for row in result if row.source == source and row.size]
            )
        )
    assert {row.doc_id: row.copies for row in result} == expected


def test_preferred_documents_are_sampled_more_often(spark):
    rows = [(n, "one two three", "a" if n < 2000 else "left out") for n in range(2100)]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA), "size")
    preference = when(col("doc_id") % 2 == 0, 3).when(col("doc_id") != 1, 1)
    mixed_df = mix_sources(docs, {"a": 1}, preference, budget=0.4)
    assert mixed_df.columns == [*docs.columns, "copy"]
    sample_counts = Counter(
        (row.source, row.size, row.doc_id % 2) for row in mixed_df.collect()
    )
    assert sample_counts.total() == 840
    assert sample_counts["a", "clutter", 0] / 840 == pytest.approx(0.75, abs=0.04)


def test_duplicate_rows_are_sampled_together(spark):
    docs = table(spark, [(1, "a b", "s")] * 2, DOCUMENTS_SCHEMA)
    copies = mix_sources(docs, (1,), budget=2.6).collect()
    assert sorted(row.copy for row in copies) == [1, 1, 2, 2, 3, 3]


def test_empty_input(spark):
    assert plan_mix(table(spark, [], DOCUMENTS_SCHEMA), (1, 2, 3)).collect() == []


def test_corpus_query_approximates_targets_and_is_deterministic(spark, configure):
    result = sorted(queries.source_mix(spark, data_dir()).collect())
    for source in {row.source for row in result}:
        source_rows = [row for row in result if row.source == source]
        target_error = abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        )
        assert target_error <= max(row.size for row in source_rows) / 2
    assert all(row.taken <= 3 * row.size for row in result)
    configure({"spark.sql.shuffle.partitions": 5})
    assert sorted(queries.source_mix(spark, data_dir()).collect()) == result
