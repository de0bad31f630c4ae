"""Test spaced-seed decontamination against a brute-force comparison at every alignment."""

import random
import re

import pytest

from tapeline.llm import decontamination, queries
from tapeline.llm.decontamination import (
    SeedConfig,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tapeline.operators.lookup import LookupTable
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    data_dir,
    replace_words,
    generate_prose,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def has_overlap(text, item):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    width, max_mismatches = (13, 2) if len(item_words) >= 13 else (len(item_words), 0)
    return width >= 8 and any(
        sum(
            a != b
            for a, b in zip(
                doc_words[doc_start : doc_start + width], item_words[item_start:]
            )
        )
        <= max_mismatches
        for doc_start in range(len(doc_words) - width + 1)
        for item_start in range(len(item_words) - width + 1)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_finds_overlaps_with_substitutions(spark, configure, broadcast_bytes):
    configure({"spark.tapeline.broadcastBytes": broadcast_bytes})
    rng = random.Random(0)
    items = [(n, generate_prose(n, size)) for n, size in enumerate((5, 9, 13, 16, 25))]
    items += [(5, None), (6, "")]
    texts = list(EDGE_CASE_TEXTS)
    for n in range(150):
        item = rng.choice(items[:5])[1]
        edit_positions = rng.sample(range(len(item.split())), rng.randint(0, 5))
        texts.append(
            f"{generate_prose(100 + n, n % 4)} {replace_words(item, *edit_positions).upper()} {generate_prose(-n, n % 3)}"
        )
    overlaps = find_overlaps(
        table(spark, enumerate(texts)), table(spark, items * 2, ITEMS_SCHEMA)
    ).collect()
    expected = [
        (n, m)
        for n, text in enumerate(texts)
        for m, item in items
        if has_overlap(text, item)
    ]
    assert sorted((row.doc_id, row.item_id) for row in overlaps) == expected
    assert 30 < len(expected) < 120


def test_prefilters_seeds_when_benchmark_is_too_large_to_broadcast(
    spark, as_if_huge, monkeypatch
):
    shuffled_counts = []
    original_join = LookupTable.join

    def join_spy(lookup, df, *args):
        if lookup.keys == ["seed"]:
            shuffled_counts.append(df.count())
        return original_join(lookup, df, *args)

    monkeypatch.setattr(LookupTable, "join", join_spy)
    # About ten seeds per filter cell, the same load as a ten-million-word benchmark.
    monkeypatch.setattr(decontamination, "FILTER_CELLS", 128)
    items = [(n, generate_prose(n, 40)) for n in range(20)]
    texts = [items[3][1], *(generate_prose(n, 500) for n in range(100, 120))]
    overlaps = find_overlaps(
        table(spark, enumerate(texts)), table(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert [(row.doc_id, row.item_id, row.n_matched) for row in overlaps] == [
        (0, 3, 40)
    ]
    assert 0 < sum(shuffled_counts) < 0.1 * (2 * 500 * 20)


def test_flags_each_row_independently_on_its_full_text(spark):
    item = generate_prose(1, 30)
    contaminated_text = f"{generate_prose(2, 20_000)} {replace_words(item, 15)}"
    rows = [
        (1, contaminated_text),
        (1, contaminated_text),
        (1, "clean"),
        (None, item),
        (None, None),
    ]
    docs = with_conflicting_columns(
        table(spark, rows), "words", "item_id", "n", "id_key"
    )
    benchmark = with_conflicting_columns(
        table(spark, [(7, item), (9, item)], ITEMS_SCHEMA), "doc_id"
    )
    result = flag_contamination(docs, benchmark).collect()
    flags = sorted(row[-4:] for row in result)
    assert flags == [(False, 0, None, 0)] * 2 + [(True, 2, 7, 29)] * 2 + [
        (True, 2, 7, 30)
    ]
    clean_rows = drop_contaminated(docs, benchmark).collect()
    assert {(row.text, row.item_id) for row in clean_rows} == {
        ("clean", "clutter"),
        (None, "clutter"),
    }


def test_empty_tables(spark):
    docs = table(spark, [(1, generate_prose(1, 20))])
    items = table(spark, [(None, generate_prose(1, 20))], ITEMS_SCHEMA)
    assert flag_contamination(docs.limit(0), items).collect() == []
    assert not flag_contamination(docs, items.limit(0)).first().contaminated


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask finds"):
        SeedConfig(masks=("111111",))


def test_corpus_query_flags_all_verbatim_matches(spark):
    corpus_dir = data_dir()
    items = [
        row.text
        for row in queries.read_corpus(spark, corpus_dir, "benchmark").collect()
    ]
    docs = queries.read_corpus(spark, corpus_dir).collect()
    verbatim_ids = {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
    flagged = (
        queries.benchmark_contamination(spark, corpus_dir)
        .filter("contaminated")
        .collect()
    )
    assert verbatim_ids <= {row.doc_id for row in flagged}
    assert 0 < len(flagged) < 1.3 * len(verbatim_ids)
