"""Test substring deduplication against a brute-force index of every byte window."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tapeline.llm import queries
from tapeline.llm.suffix_dedup import ParsingConfig, remove_duplicate_substrings
from tapeline.llm.texts import TextBatch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    data_dir,
    replace_words,
    generate_prose,
    table,
    with_conflicting_columns,
)


def brute_force_dedup(rows, window):
    """Yield the retained bytes and the removed byte ranges for each row."""
    encoded_docs = [
        (float("inf") if n is None else n, (text or "").encode()) for n, text in rows
    ]
    first_doc_by_window = {}
    for doc_id, data in sorted(encoded_docs):
        for offset in range(len(data) - window + 1):
            first_doc_by_window.setdefault(data[offset : offset + window], doc_id)
    for doc_id, data in encoded_docs:
        removed_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if first_doc_by_window[data[offset : offset + window]] < doc_id:
                removed_mask[offset : offset + window] = b"\1" * window
        runs = groupby(range(len(data)), removed_mask.__getitem__)
        removed_runs = (list(run) for is_removed, run in runs if is_removed)
        retained = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield retained, [(run[0], run[-1] + 1) for run in removed_runs]


def assert_matches_brute_force(spark, rows, window, **options):
    indexed_rows = [(*row, n) for n, row in enumerate(rows)]
    docs = table(spark, indexed_rows, "doc_id long, text string, n long")
    result = sorted(
        remove_duplicate_substrings(docs, window, False, **options).collect(),
        key=lambda row: row.n,
    )
    actual = [(row.text or b"", [tuple(run) for run in row.removed]) for row in result]
    assert actual == list(brute_force_dedup(rows, window))


def make_edge_case_rows():
    passage = generate_prose(1, 60)
    page = generate_prose(2, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        page,
        page,
        replace_words(page, 20, 90),
        generate_prose(3, 20_000) + passage,
    ]
    texts += [
        f"{generate_prose(n, n)} {passage} {generate_prose(-n, 9)}"
        for n in range(10, 40)
    ]
    texts += [
        "z" * 49,
        "z" * 49,
        "z" * 50,
        "z" * 400,
        "\0" * 70,
        "\0" * 90,
        "ab" * 60,
        "ba" * 80,
    ]
    texts += [passage[:30], passage[30:60], "語" * 40, "誤" + "語" * 20 + "誠"]
    duplicate_text = generate_prose(4, 50)
    return [
        *enumerate(texts),
        (500, duplicate_text),
        (500, duplicate_text),
        (None, page),
        (-7, passage[100:190]),
    ]


@pytest.mark.parametrize("hot_occurrences", [3, 10_000])
def test_edge_cases_across_many_blocks_match_brute_force(spark, hot_occurrences):
    assert_matches_brute_force(
        spark,
        make_edge_case_rows(),
        50,
        hot_occurrences=hot_occurrences,
        block_bytes=8_000,
    )


@pytest.mark.parametrize("window", [8, 21, 150])
def test_binary_alphabet_texts_match_brute_force(spark, relayed, window):
    rng = random.Random(window)
    fragments = ["".join(rng.choices("ab", k=rng.randint(1, window))) for _ in range(6)]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 9)))) for n in range(150)
    ]
    assert_matches_brute_force(
        spark, rows, window, hot_occurrences=20, block_bytes=2_000
    )


def test_every_window_contains_a_trigger():
    config = ParsingConfig(50)
    batch = TextBatch(pa.array([generate_prose(5, 5_000)]))
    triggers = config.triggers(batch)
    window_starts = np.arange(len(batch.data) - 49)
    assert (
        triggers[np.searchsorted(triggers, window_starts)] + config.width
        <= window_starts + 50
    ).all()
    assert len(triggers) < len(batch.data) / 10


def test_dictionary_and_parse_yield_windows_in_lexicographic_order():
    config = ParsingConfig(30)
    data = (
        generate_prose(6, 80) * 2 + replace_words(generate_prose(6, 80), 9, 50)
    ).encode()
    triggers = config.triggers(TextBatch(pa.array([data])))
    max_prefix_len = config.reach
    inner_triggers = [
        (t, t - prev - 1)
        for prev, t in zip(triggers, triggers[1:])
        if t + 30 <= len(data)
    ]
    padded_contexts = [
        data[t - prefix_len : t + 30].rjust(30 + max_prefix_len, b"\0")
        for t, prefix_len in inner_triggers
    ]
    rows = [
        (0, prefix_len, max_prefix_len, list(text))
        for (_, prefix_len), text in zip(inner_triggers, padded_contexts)
    ]
    context_indices, offsets, is_new = config.corpus_order(
        np.array(rows, config.context)
    )
    windows = [
        padded_contexts[i][max_prefix_len - offset :][:30]
        for i, offset in zip(context_indices, offsets)
    ]
    assert windows == sorted(windows)
    assert is_new.sum() == len(set(windows))


def test_removal_respects_utf8_boundaries_and_preserves_other_columns(spark):
    shared_text = generate_prose(7, 30)
    docs = table(
        spark, [(1, f"é{shared_text}語"), (2, f"aĩ{shared_text}誤b"), (3, None)]
    )
    deduplicated_df = remove_duplicate_substrings(
        with_conflicting_columns(docs, "kept", "removed")
    )
    rows_by_id = {row.doc_id: row for row in deduplicated_df.collect()}
    assert [rows_by_id[n].text for n in (1, 2, 3)] == [f"é{shared_text}語", "ab", None]
    assert (rows_by_id[2].kept, rows_by_id[2].document, rows_by_id[3].removed) == (
        "clutter",
        "clutter",
        [],
    )


def test_empty_input(spark):
    assert remove_duplicate_substrings(table(spark, [])).collect() == []


def test_corpus_query_matches_brute_force(spark):
    corpus_dir = data_dir("sf0.001")
    rows = sorted(
        queries.read_corpus(spark, corpus_dir).select("doc_id", "text").collect()
    )
    sizes = [len(row.text.encode()) for row in rows]
    expected = [
        (
            row.doc_id,
            size,
            size - len(retained),
            len(removed_runs),
            hashlib.sha256(retained).hexdigest(),
        )
        for row, size, (retained, removed_runs) in zip(
            rows, sizes, brute_force_dedup(rows, 50)
        )
    ]
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, corpus_dir).collect()))
        == expected
    )
