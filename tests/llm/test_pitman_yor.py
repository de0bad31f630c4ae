"""Test the Pitman-Yor sampler against exact distributions and its scores against reference counts."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tapeline.llm import pitman_yor, queries, seating
from tapeline.llm.parcels import PARCELS
from tapeline.llm.pitman_yor import score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    data_dir,
    generate_prose,
    table,
    with_conflicting_columns,
    split_words,
)

FAST_SAMPLER_OPTIONS = {"burn_in": 0, "samples": 2}


def compute_table_count_distribution(customers, strength, discount, parent_prob):
    """Return the exact table count distribution of a Chinese restaurant process with a single observed dish."""
    pmf = np.zeros(customers + 1)
    pmf[0] = 1
    tables = np.arange(customers + 1)
    for n_seated in range(customers):
        new_table_mass = np.roll(pmf * (strength + discount * tables) * parent_prob, 1)
        pmf = pmf * (n_seated - discount * tables) + new_table_mass
        pmf /= pmf.sum()
    return pmf


@pytest.mark.parametrize(
    "customers, in_parent", [(5, 0.3), (60, 0.6), (500, 0.6), (500, 0.001)]
)
def test_gibbs_sampler_converges_to_table_count_posterior(customers, in_parent):
    rng = np.random.default_rng(0)
    tables = np.ones(3000, np.int64)
    for _ in range(40):
        new_table_weight = (
            seating.sample_new_table_factor(tables, 20, 0.7, rng) * in_parent
        )
        tables = seating.sample_table_counts(
            np.full(len(tables), customers), new_table_weight, 0.7, rng
        )
    pmf = compute_table_count_distribution(customers, 20, 0.7, in_parent)
    counts = np.arange(customers + 1)
    mean = pmf @ counts
    assert tables.mean() == pytest.approx(mean, rel=0.03)
    assert tables.std() == pytest.approx(
        math.sqrt(pmf @ (counts - mean) ** 2), rel=0.15
    )


def test_log_gamma():
    values = [0.01, 0.5, 1, 7.3, 1e9]
    expected = [math.lgamma(value) for value in values]
    assert seating.log_gamma(np.array(values)) == pytest.approx(expected, abs=1e-4)


def test_edge_case_counts_and_base_scores_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 20_000),
        *(generate_prose(n, 40) for n in range(1, 40)),
        "UNSEEN x X",
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, texts[10]), (1, texts[10])]
    docs = with_conflicting_columns(table(spark, rows), "score", "held_out")
    result = score_documents(
        docs, col("doc_id") % 4 == 0, block_bytes=5_000, **FAST_SAMPLER_OPTIONS
    ).collect()

    tokenized_docs = [(n, [*split_words(text, lower=True), None]) for n, text in rows]
    counts = Counter(
        token for n, tokens in tokenized_docs if n is None or n % 4 for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = Counter(
        (
            n,
            n is not None and n % 4 == 0,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            round(
                math.fsum(
                    math.log10((counts[token] + 0.1) / smoothed_total)
                    for token in tokens
                ),
                5,
            ),
        )
        for n, tokens in tokenized_docs
    )
    assert Counter((*row[:5], round(row.base_score, 5)) for row in result) == expected
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in result)


def test_text_probabilities_sum_to_one(spark):
    texts = [
        " ".join(words)
        for n in range(9)
        for words in product(["a", "b", "new"], repeat=n)
    ]
    train_texts = ["a b", "a", "", "b", "a b"] * 40
    docs = table(spark, [*enumerate(texts), *((-1, text) for text in train_texts)])
    result = score_documents(docs, col("doc_id") >= 0).filter("held_out").collect()
    probabilities = {texts[row.doc_id]: 10**row.score for row in result}
    assert sum(probabilities.values()) == pytest.approx(1, abs=1e-4)
    assert probabilities["a b"] == pytest.approx(0.4, abs=0.03)


def test_scores_are_deterministic_across_partition_counts(spark):
    docs = table(spark, [(n, generate_prose(n, 200)) for n in range(20)])
    first, second = (
        score_documents(docs.repartition(n), **FAST_SAMPLER_OPTIONS).collect()
        for n in (1, 3)
    )
    assert sorted(first) == sorted(second)


def test_relay_routing_does_not_change_scores(spark, request):
    docs = table(spark, [(n, generate_prose(n, 300)) for n in range(40)])
    direct_result = score_documents(
        docs, block_bytes=2_000, **FAST_SAMPLER_OPTIONS
    ).collect()
    request.getfixturevalue("relayed")
    assert sorted(
        score_documents(docs, block_bytes=2_000, **FAST_SAMPLER_OPTIONS).collect()
    ) == sorted(direct_result)


def test_gibbs_sweeps_shuffle_only_repeated_bigrams(spark, monkeypatch):
    original_resume = pitman_yor._resume
    shuffle_sizes = []

    def resume_spy(state_df, messages_df, step, schema=PARCELS):
        if schema == PARCELS:
            shuffled_df = state_df.filter("receiver < 0").union(messages_df)
            shuffle_sizes.append(shuffled_df.agg(F.sum("size")).first()[0])
        return original_resume(state_df, messages_df, step, schema)

    monkeypatch.setattr(pitman_yor, "_resume", resume_spy)
    docs = table(spark, [(1, " ".join(f"w{n}" for n in range(5000))), (2, "a b a b")])
    assert score_documents(docs, **FAST_SAMPLER_OPTIONS).count() == 2
    assert 0 < max(shuffle_sizes) < 20


def test_edge_case_scores_match_full_sweep_baseline(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_prose(n, 60) for n in range(24))]),
        (None, "no id"),
    ]
    docs = table(spark, [*rows, rows[9], rows[9]])
    held_out = col("doc_id") % 4 == 0
    result = score_documents(
        docs, held_out, burn_in=2, samples=2, block_bytes=500
    ).collect()
    scores = {row.doc_id: row.score for row in result}
    expected = {
        None: -3.192657534,
        0: -1.4608365999,
        8: -162.8385036717,
        9: -31.4839254868,
    }
    assert {doc_id: scores[doc_id] for doc_id in expected} == pytest.approx(
        expected, rel=1e-9
    )
    assert sum(row.score for row in result) == pytest.approx(-2192.5759428989, rel=1e-9)


def test_no_training_data_and_empty_input(spark):
    docs = table(spark, [(1, "all unknown")])
    row = score_documents(docs, lit(True), burn_in=0, samples=1).first()
    assert (row.n_known, row.train_tokens, row.base_score, row.score) == (0, 0, 0, 0)
    assert score_documents(docs.limit(0), burn_in=0, samples=1).collect() == []


def test_outperforms_unigram_baseline_on_held_out_documents(spark):
    held_out = (
        queries.language_model_scores(spark, data_dir()).filter("held_out").collect()
    )
    assert 50 < len(held_out) < 150
    assert sum(row.score for row in held_out) > 0.97 * sum(
        row.base_score for row in held_out
    )
