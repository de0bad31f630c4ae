"""Test the array, text and shuffle helpers shared by the operators."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeline.llm.arrays import distinct, stable_argsort
from tapeline.llm.parcels import (
    LANES,
    _relay_messages,
    receive_responses,
    build_records,
    receive_records,
    send,
)
from tapeline.llm.scratch import ScratchStore
from tapeline.llm.texts import TextBatch, iter_chunk_slices
from tests.llm.corpus import split_words

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
texts = st.lists(st.none() | st.text("ab\0é語 \n\x0b\x1c", max_size=40), max_size=8)


@hypothesis_settings
@given(st.lists(st.integers(0, 5) | st.integers(2**64 - 6, 2**64 - 1)))
def test_stable_argsort_and_distinct_match_numpy(values):
    keys = np.array(values, np.uint64)
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()
    for actual, expected in zip(distinct(keys), np.unique(keys, return_inverse=True)):
        assert actual.tolist() == expected.tolist()


@hypothesis_settings
@given(texts)
def test_word_hashes_are_consistent_and_collision_free(rows):
    batch = TextBatch(pa.array(["skipped", *rows], pa.string())[1:])
    spans = batch.words()
    expected = [split_words(text) for text in rows]
    assert spans.counts.tolist() == [len(words) for words in expected]
    words = sum(expected, [])
    hashes = batch.hashes(spans.starts, spans.ends).tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@hypothesis_settings
@given(texts)
def test_chunk_slices_cover_every_text_exactly_once(rows):
    column = pa.array(rows, pa.string())
    assert [
        text
        for chunk_slice in iter_chunk_slices(column, 150)
        for text in rows[chunk_slice]
    ] == rows


@pytest.mark.parametrize("size", [0, 5, 3000])
def test_responses_are_returned_in_request_order(size):
    rng = np.random.default_rng(0)
    dtype = np.dtype([("key", "u8"), ("flag", "u1")])
    records = build_records(dtype, rng.integers(2**62, size=size), 1)
    shards = rng.integers(4, size=size)
    requests = send(9, shards, records)
    responses = [
        send(shard, *receive_records(requests.slice(i, 1), dtype))
        for i, shard in enumerate(requests["receiver"].to_pylist())
    ]
    messages = pa.concat_tables([requests.slice(0, 0), *reversed(responses)])
    assert (receive_responses(messages, dtype, shards) == records).all()


def test_relay_routes_each_record_to_its_destination_block():
    blocks = np.arange(100_000) // 4 << 32 | np.arange(100_000) % 4
    lane_messages = pa.concat_tables(
        [send(shard, blocks, blocks + shard) for shard in (700, 300)]
    )
    assert len(lane_messages) == 2 * LANES
    delivered = _relay_messages(
        lane_messages.filter(lane_messages["receiver"].to_numpy() == 1000)
    )
    assert delivered["receiver"].to_pylist() == blocks[blocks % LANES == 1000].tolist()
    for i, block in enumerate(delivered["receiver"].to_pylist()):
        senders, records = receive_records(delivered.slice(i, 1), blocks.dtype)
        assert (senders.tolist(), records.tolist()) == (
            [300, 700],
            [block + 300, block + 700],
        )


def test_scratch_tables_are_cleaned_up_on_job_failure(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/*.parquet"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"), ScratchStore(
        spark
    ) as scratch:
        scratch.store(scratch.store(spark.range(3)).selectExpr("1 / id AS ratio"))
    assert set(checkpoint_dir.glob("*/*.parquet")) == existing_paths
