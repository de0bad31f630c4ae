"""Test token counts against the Hugging Face ``tokenizers`` reference implementation."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tapeline.llm import queries
from tapeline.llm.token_counts import TokenCounter, count_tokens, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    data_dir,
    generate_prose,
    table,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"aaeinst  \n\t'!.<|>09éÉßİΣς語😀́ \u0085 　\x1c\x00",
    *(
        "'ll",
        "'S",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "the",
        "\r\n",
        "é",
    ),
]


def count_reference_tokens(name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding.ids) for encoding in encodings]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_random_and_edge_case_texts_match_reference(name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30))) for _ in range(5000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a" * 10_001,
        "!" * 777,
        generate_prose(1, 2000).replace(" ", "").replace(".", ""),
    ]
    counter = TokenCounter(Path(resolve_tokenizer_path(name)).read_text())
    assert counter.count(pa.array(texts)).tolist() == count_reference_tokens(
        name, texts
    )
    assert counter.count(pa.array(["", " "])).tolist() == count_reference_tokens(
        name, ["", " "]
    )


def test_count_tokens_preserves_other_columns(spark):
    rows = [(None, None), (1, generate_prose(2, 20_000)), (2, "same"), (2, "same")]
    docs = with_conflicting_columns(table(spark, rows), "n_tokens")
    path = resolve_tokenizer_path(queries.TOKENIZER_FILE)
    result = count_tokens(docs, path).collect()
    expected = count_reference_tokens(
        queries.TOKENIZER_FILE, [text for _, text in rows]
    )
    assert [row.n_tokens for row in result] == expected
    assert {row.found for row in result} == {"clutter"}
    assert count_tokens(docs.limit(0), path).collect() == []


def test_rejects_unsupported_tokenizer_config():
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError):
        TokenCounter(json.dumps(tokenizer_config))


def test_corpus_query_matches_reference(spark):
    docs = sorted(queries.read_corpus(spark, data_dir()).collect())
    counts = count_reference_tokens(queries.TOKENIZER_FILE, [doc.text for doc in docs])
    expected = [
        (doc.doc_id, len(doc.text.encode()), n, n > 2048)
        for doc, n in zip(docs, counts)
    ]
    assert (
        sorted(map(tuple, queries.token_counts(spark, data_dir()).collect()))
        == expected
    )
