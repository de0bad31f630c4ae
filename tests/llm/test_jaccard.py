"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tapeline.llm import jaccard, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    data_dir,
    replace_words,
    generate_prose,
    table,
    with_conflicting_columns,
    split_words,
)


def shingles(text, width):
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + bool(words))
    }


def all_links(rows, width, threshold_pct):
    shingle_sets = [
        (doc_id, shingles(text, width)) for doc_id, text in rows if doc_id is not None
    ]
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            yield min(left_id, right_id), max(left_id, right_id), overlap / (
                len(left) + len(right) - overlap
            )


def brute_force_clusters(rows, width, threshold_pct):
    cluster_ids = {doc_id: doc_id for doc_id, _ in rows}
    for left_id, right_id, _ in all_links(rows, width, threshold_pct):
        low, high = sorted((cluster_ids[left_id], cluster_ids[right_id]))
        cluster_ids = {
            doc_id: low if root == high else root
            for doc_id, root in cluster_ids.items()
        }
    return Counter(
        (doc_id, len(shingles(text, width)), cluster_ids[doc_id])
        for doc_id, text in rows
    )


def generate_near_duplicates(seed, count, n_words, max_edits):
    rng = random.Random(seed)
    original = generate_prose(seed, n_words)
    edit_positions = (
        rng.sample(range(n_words), rng.randint(1, max_edits)) for _ in range(count)
    )
    return [
        replace_words(original, *positions, mark=f"v{n}_")
        for n, positions in enumerate(edit_positions)
    ]


def test_edge_cases_chains_and_large_clusters_match_brute_force(
    spark, relayed, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE_SETS", 16)
    long_text = generate_prose(1, 20_000)
    words = [f"w{n}" for n in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two\twords",
        "two words more",
        "é",
        "É",
    ]
    texts += [
        long_text,
        replace_words(long_text, 5, 19_000),
        long_text[: len(long_text) // 2],
        *generate_near_duplicates(2, 90, 150, 4),
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 60, 4)]
    texts += [" ".join(words[170 : 170 + size]) for size in (12, 11, 9)]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, long_text),
        (900, "twice the same"),
        (900, "twice the same"),
    ]
    rows += [(901, "one id"), (901, "other text"), (902, "other text")]
    docs = with_conflicting_columns(
        table(spark, rows), "size", "shared", "component_id"
    )
    clusters_df = jaccard.find_similar_groups(docs, 3, 0.9, block_bytes=30_000)
    assert Counter(map(tuple, clusters_df.collect())) == brute_force_clusters(
        rows, 3, 90
    )


def test_finds_all_similar_pairs_between_distinct_texts(spark):
    rows = list(enumerate(generate_near_duplicates(3, 40, 120, 3)))
    pairs = jaccard.find_similar_pairs(
        table(spark, [*rows, (99, rows[5][1])])
    ).collect()
    assert sorted(map(tuple, pairs)) == sorted([*all_links(rows, 5, 80), (5, 99, 1.0)])
    assert 40 < len(pairs) < 40 * 39 / 2


def test_large_clusters_are_not_expanded_into_all_pairs(spark, monkeypatch):
    verified_pairs = []
    original_verify = jaccard._SimilarityJoin.verify

    def verify_spy(join, pairs):
        verified_pairs.extend(pairs.collect())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard._SimilarityJoin, "verify", verify_spy)
    texts = generate_near_duplicates(4, 400, 200, 1) + [generate_prose(5, 50)] * 400
    clusters = jaccard.find_similar_groups(table(spark, enumerate(texts))).collect()
    assert Counter(row.component_id for row in clusters) == {0: 400, 400: 400}
    assert len(set(verified_pairs)) == len(verified_pairs) < 2 * 400


def test_suffix_bound_never_underestimates_overlap_and_prunes():
    rng = np.random.default_rng(0)
    for size in (0, 1, 5, 300):
        left, right = (np.unique(rng.integers(500, size=size)) for _ in range(2))
        assert jaccard.suffix_overlap_bound(left, right) >= len(
            np.intersect1d(left, right)
        )
    assert jaccard.suffix_overlap_bound(np.arange(100), np.arange(50, 150)) < 60


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_prose(6, 100)
    rows = [
        (3, text),
        (3, text),
        (7, replace_words(text, 50)),
        (8, None),
        (9, None),
        (None, text),
    ]
    docs = with_conflicting_columns(table(spark, rows), "component_id")
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        3: 1,
        8: 1,
        9: 1,
        None: 1,
    }


def test_empty_input_and_invalid_threshold(spark):
    assert jaccard.find_similar_groups(table(spark, [])).collect() == []
    with pytest.raises(ValueError):
        jaccard.find_similar_groups(table(spark, []), threshold=0)


def test_corpus_query_matches_brute_force(spark):
    rows = (
        queries.read_corpus(spark, data_dir("sf0.001"))
        .select("doc_id", "text")
        .collect()
    )
    clusters = queries.near_copy_groups(spark, data_dir("sf0.001")).collect()
    assert Counter(map(tuple, clusters)) == brute_force_clusters(rows, 3, 90)
