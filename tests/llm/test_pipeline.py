"""Test the pipeline end to end on a corpus with injected cases and on empty tables."""

from collections import Counter

import corpus_pipeline
from tapeline.llm.scratch import ScratchStore
from tests.llm.corpus import (
    replace_words,
    generate_prose,
    table,
    with_conflicting_columns,
    split_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
OTHER_SYLLABLES = "zy wq xü jj fh pf ck".split()
PASSAGE = generate_prose(1000, 60)
ITEM = generate_prose(1001, 25)
INJECTED_DOCUMENTS = {
    100: None,
    101: "",
    102: "123 456",
    110: generate_prose(1, 150),
    111: replace_words(generate_prose(1, 150), 70),
    120: f"{generate_prose(120, 90)} {PASSAGE}",
    121: f"{generate_prose(121, 90)}\n{PASSAGE}",
    130: f"{generate_prose(130, 90)} {replace_words(ITEM, 8, 16)}",
    140: generate_prose(140, 20_000),
    None: generate_prose(150, 80),
}


def write_corpus(spark, corpus_dir, rows, items):
    docs = with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "score", "removed", "size", "component_id"
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def test_each_stage_affects_only_the_expected_documents(spark, tmp_path):
    clean_rows = [
        (n, generate_prose(n, 150), "one", f"s{n % 3}", None) for n in range(30)
    ]
    clean_rows += [
        (n, generate_prose(n, 150, OTHER_SYLLABLES), "two", None, 0)
        for n in range(30, 60)
    ]
    injected_rows = [
        (doc_id, text, None, "s0", 0) for doc_id, text in INJECTED_DOCUMENTS.items()
    ]
    docs = write_corpus(
        spark,
        tmp_path,
        [*clean_rows, clean_rows[5], *injected_rows],
        [(1, ITEM), (None, None)],
    )
    schema, results = docs.schema, [docs.collect()]
    with ScratchStore(spark) as scratch:
        for _, stage in corpus_pipeline.STAGES:
            assert docs.schema == schema
            docs = scratch.store(stage(spark, docs, str(tmp_path)))
            results.append(docs.collect())

    id_counts = [Counter(row.doc_id for row in rows) for rows in results]
    dropped_ids = [
        sorted((before - after).elements())
        for before, after in zip(id_counts, id_counts[1:-1])
    ]
    assert dropped_ids == [[100, 101, 102], [5, 110, 111], [], [130]]
    before, after = ({row.doc_id: row.text for row in rows} for rows in results[2:4])
    assert after == before | {121: f"{generate_prose(121, 90)}\n"}
    assert all(
        row.n_chars == len(row.text) and row.removed == "clutter" for row in results[-1]
    )

    # Two sources are capped at three copies. The others have equal weights, so each gets about 10,100 words.
    copies = {
        (row.source, id_counts[-1][row.doc_id])
        for row in results[-2]
        if row.source != "s0"
    }
    assert copies == {("s1", 3), ("s2", 3), (None, 2), (None, 3)}
    words_before_mix, words_after_mix = (
        sum(len(split_words(row.text)) for row in rows) for rows in results[-2:]
    )
    assert abs(words_after_mix - words_before_mix) <= 20_000 / 2


def test_empty_tables(spark, tmp_path):
    docs = write_corpus(spark, tmp_path, [], [])
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (mixed_df.columns, mixed_df.collect()) == ([*docs.columns, "copy"], [])
