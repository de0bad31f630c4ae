"""Substring deduplication with a suffix array built by prefix-free parsing.

The parsing follows Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A rolling
hash marks some strings as *triggers*, which split a text into overlapping *phrases*. Every suffix
of the text is a suffix of a phrase, up to the end of a trigger, followed by a suffix of the parse.
No such phrase suffix is a prefix of another. Text suffixes are therefore ordered by the suffix
array of the phrase dictionary, with ties broken by the suffix array of the parse.

Three properties allow this to be distributed:

* Suffixes only need sorting up to the minimum duplicate length, and triggers are dense enough that
  every *window* of that length contains one. A trigger plus its surrounding bytes, its *context*,
  is therefore enough to sort the suffixes of its phrase.
* Identical windows have the same first trigger, so the dictionary and parse are sharded by trigger.
  To avoid skew, the windows of a hot trigger are instead sharded individually by content.
* A trigger that occurs once cannot be part of a duplicate. Counting triggers first means only the
  highly repetitive part of the corpus has to be sorted, and its dictionary is small.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.types import StructType

from tapeline.llm.arrays import (
    sizes_to_offsets,
    mix64,
    ragged_indices,
    rows_to_sort_keys,
    run_start_mask,
    totals,
)
from tapeline.llm.documents import cast_to_schema, nest_columns, unnest_columns
from tapeline.llm.parcels import (
    BLOCK_BYTES,
    DocumentBlocks,
    receive_responses,
    build_records,
    receive_records,
    send,
    assign_shards,
)
from tapeline.llm.scratch import ScratchStore
from tapeline.llm.texts import TextBatch

HASHED_BYTES = 4
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
MAX_TRIGGER_OFFSET = 63
MAX_DOC_ID = np.iinfo(np.int64).max

COUNT_DTYPE = np.dtype([("fingerprint", "u4"), ("count", "u4")])
FREQUENCY_DTYPE = np.dtype("u1")
UNIQUE, SHARED, HOT = range(3)
# Bytes before and after the trigger covered by a context's duplicate windows, or NO_EXTENT if none.
EXTENT_DTYPE = np.dtype([("left", "i1"), ("right", "i1")])
NO_EXTENT = -1
RESULT_SCHEMA = "kept binary, removed array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = True,
    hot_occurrences: int = 10_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every ``min_bytes`` substring that also occurs in a document with a smaller ``doc_id``.

    ``text`` is replaced by the remaining text, and ``removed`` lists the maximal removed spans as
    byte offsets ``[start, end)`` into the UTF-8 input. Substrings are matched against the original
    input and never cross documents. Spans are expanded to character boundaries; if
    ``whole_characters`` is false, they are byte-exact and ``text`` is binary. ``hot_occurrences``
    and ``block_bytes`` only affect how the work is partitioned.

    Null, empty and short texts are unchanged, and long texts are not truncated. Rows with the same
    ``doc_id`` are not deduplicated against each other, and null ids sort last. Empty input gives
    empty output. Other columns are preserved, except that an existing ``removed`` is overwritten.
    """
    if min_bytes < 2 * HASHED_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * HASHED_BYTES}")
    nested_df = nest_columns(
        docs, doc_id=col("doc_id").cast("long"), text=col("text").cast("binary")
    )
    nested_df = nested_df.withColumn(
        "document", col("document").withField("text", isnull("text"))
    )
    with ScratchStore(docs.sparkSession) as scratch:
        blocks = DocumentBlocks.store(nested_df, scratch, block_bytes)
        job = _DedupJob(
            ParsingConfig(min_bytes),
            count_shards=blocks.shards(2 * block_bytes),
            sort_shards=blocks.shards(block_bytes // 2),
            hot_occurrences=hot_occurrences,
            whole_characters=whole_characters,
        )
        frequencies_df = scratch.store(
            blocks.exchange(blocks.ask(job.send_triggers), job.count)
        )
        contexts_df = blocks.resume(frequencies_df, job.send_contexts)
        extents_df = scratch.store(blocks.exchange(contexts_df, job.find_repeats))
        scratch.keep(blocks.table, frequencies_df, extents_df)
    responses_df = frequencies_df.withColumn("is_extent", lit(False)).unionByName(
        extents_df.withColumn("is_extent", lit(True))
    )
    schema = StructType(
        [nested_df.schema["document"], *StructType.fromDDL(RESULT_SCHEMA)]
    )
    kept_text = col("kept").cast("string" if whole_characters else "binary")
    updated_doc = col("document").withField(
        "text", when(~col("document.text"), kept_text)
    )
    deduped_df = blocks.resume(
        responses_df, lambda *args: cast_to_schema(job.cut(*args), schema), schema
    )
    return unnest_columns(
        deduped_df.withColumn("document", updated_doc), removed=col("removed")
    )


class ParsingConfig:
    """Trigger selection and context sorting for windows of ``window`` bytes.

    A trigger is ``width`` bytes long, and every window has one starting at most ``reach`` bytes in.
    """

    def __init__(self, window: int):
        self.window = window
        self.reach = min(MAX_TRIGGER_OFFSET, (window - HASHED_BYTES - 1) // 2)
        self.width = window - self.reach
        text_field = ("text", "u1", window + self.reach)
        self.context = np.dtype(
            [("doc_id", "i8"), ("left", "u1"), ("right", "u1"), text_field]
        )

    def triggers(self, texts: TextBatch) -> np.ndarray:
        """Return the start offsets of all triggers.

        A string is a trigger if the minimum of its first ``reach + 2`` rolling hashes is the first
        or last of them. Unlike testing for a zero hash, this bounds the phrase length (Edgar,
        "Syncmers are more sensitive than minimizers", 2021).
        """
        span = self.reach + 2
        hashes = texts.numbers(HASHED_BYTES) * HASH_MULTIPLIER
        rolling_min, covered = hashes, 1
        while covered < span:
            step = min(covered, span - covered)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered = covered + step
        positions = np.flatnonzero(
            (rolling_min == hashes[: len(rolling_min)])
            | (rolling_min == hashes[span - 1 :])
        )
        text_ends = np.repeat(
            texts.offsets[1:], np.diff(np.searchsorted(positions, texts.offsets))
        )
        return positions[positions + self.width <= text_ends]

    def corpus_order(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort the windows of all contexts lexicographically.

        Returns each window's context index, the trigger's byte offset within the window, and
        whether the window differs from the previous one.
        """
        left = contexts["left"].astype(np.int64)
        right = contexts["right"].astype(np.int64)
        suffix_ranks, suffix_offsets = self._sort_dictionary(contexts)
        parse_ranks, prefix_ranks = self._sort_parse(contexts)
        context_idx, window_idx = ragged_indices(left + right - self.reach + 1)
        trigger_offset = left[context_idx] - window_idx
        dict_rank = suffix_ranks[suffix_offsets[context_idx] + trigger_offset]
        parse_rank = parse_ranks[context_idx]
        order = np.argsort(dict_rank * len(contexts) + parse_rank)
        context_idx = context_idx[order]
        trigger_offset = trigger_offset[order]
        dict_rank = dict_rank[order]
        parse_rank = parse_rank[order]
        return (
            context_idx,
            trigger_offset,
            run_start_mask(dict_rank)
            | run_start_mask(prefix_ranks[trigger_offset, parse_rank]),
        )

    def _sort_dictionary(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranks of the distinct phrases' suffixes and each context's offset into them."""
        phrases = np.column_stack(
            [contexts["left"], contexts["text"][:, : self.window]]
        )
        _, first_idx, phrase_ids = np.unique(
            rows_to_sort_keys(phrases), return_index=True, return_inverse=True
        )
        suffix_counts = phrases[first_idx, 0].astype(np.int64) + 1
        dictionary = np.pad(phrases[first_idx, 1:], [(0, 0), (0, self.reach)])
        phrase_idx, trigger_offset = ragged_indices(suffix_counts)
        suffixes = sliding_window_view(dictionary, self.window, axis=1)[
            phrase_idx, self.reach - trigger_offset
        ]
        ranks = np.unique(rows_to_sort_keys(suffixes), return_inverse=True)[1]
        return ranks, sizes_to_offsets(suffix_counts)[phrase_ids]

    def _sort_parse(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank the parse suffix that follows each context's phrase, up to the window length.

        The second result re-ranks those suffixes for each trigger offset, truncated to the bytes
        that a window with that offset covers.
        """
        suffixes = contexts["text"][:, self.reach :]
        _, first_idx, ranks = np.unique(
            rows_to_sort_keys(suffixes), return_index=True, return_inverse=True
        )
        lcp = np.append(
            0, (suffixes[first_idx[1:]] != suffixes[first_idx[:-1]]).argmax(axis=1)
        )
        prefix_lengths = self.window - np.arange(self.reach + 1)
        return ranks, np.cumsum(lcp < prefix_lengths[:, None], axis=1, dtype=np.int32)


class _ContextGroups:
    """Groups of identical contexts. Only the ``first`` of each, by ``doc_id``, needs a lookup."""

    def __init__(self, keys: np.ndarray, contexts: np.ndarray):
        unique_keys, self._group = np.unique(keys, return_inverse=True)
        min_doc_ids = np.full(len(unique_keys), MAX_DOC_ID)
        np.minimum.at(min_doc_ids, self._group, contexts["doc_id"])
        self._is_later = contexts["doc_id"] > min_doc_ids[self._group]
        self._whole = build_records(EXTENT_DTYPE, contexts["left"], contexts["right"])
        self.first = np.empty(len(unique_keys), np.int64)
        self.first[self._group[~self._is_later]] = np.flatnonzero(~self._is_later)

    def spread(self, extents: np.ndarray) -> np.ndarray:
        """Expand per-group extents to all contexts. Copies in later documents get their full extent."""
        return np.where(self._is_later, self._whole, extents[self._group])


def _merge_extents(
    context_idx: np.ndarray, left: np.ndarray, right: np.ndarray, num_contexts: int
) -> np.ndarray:
    """Merge each context's windows into one extent. They all overlap at the context's trigger."""
    max_extents = np.full((2, num_contexts), NO_EXTENT, np.int8)
    np.maximum.at(max_extents[0], context_idx, left.astype(np.int8))
    np.maximum.at(max_extents[1], context_idx, right.astype(np.int8))
    return build_records(EXTENT_DTYPE, *max_extents)


class _BlockContexts:
    """One block's candidate duplicate contexts. ``asked`` holds the distinct ones to look up."""

    SITE = np.dtype(
        [
            ("at", "i8"),
            ("left", "i2"),
            ("right", "i2"),
            ("doc_id", "i8"),
            ("route", "u8"),
        ]
    )

    def __init__(self, job: _DedupJob, documents: pa.Table, frequencies: pa.Table):
        self.parsing = job.parsing
        self.texts = TextBatch(documents["text"])
        positions, hashes = job.hashed_triggers(self.texts)
        unique_hashes, trigger_idx = np.unique(hashes, return_inverse=True)
        shard_ids = assign_shards(unique_hashes, job.count_shards)
        frequency = receive_responses(frequencies, FREQUENCY_DTYPE, shard_ids)[
            trigger_idx
        ]

        row_idx, left, right = self._margins(positions, frequency == UNIQUE)
        doc_ids = documents["doc_id"].fill_null(MAX_DOC_ID).to_numpy()[row_idx]
        is_candidate = (frequency != UNIQUE) & (left + right >= self.parsing.reach)
        columns = (
            column[is_candidate] for column in (positions, left, right, doc_ids, hashes)
        )
        self.sites = build_records(self.SITE, *columns)

        self._copies = _ContextGroups(self._fingerprints(self.sites), self.sites)
        is_hot = frequency[is_candidate][self._copies.first] == HOT
        self._whole_of, parts = self._split(self.sites[self._copies.first], is_hot)
        self._part_copies = _ContextGroups(self._fingerprints(parts), parts)
        self.asked = parts[self._part_copies.first]
        self.shards = assign_shards(self.asked["route"], job.sort_shards)

    def _margins(
        self, positions: np.ndarray, is_unique: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each trigger's row index and how far left and right a duplicate window can extend."""
        offsets = self.texts.offsets
        reach = self.parsing.reach
        row_idx = ragged_indices(np.diff(np.searchsorted(positions, offsets)))[0]
        left = np.minimum(
            np.diff(positions, prepend=-1) - 1, positions - offsets[row_idx]
        )
        next_unique = np.minimum.accumulate(
            np.where(is_unique, positions, offsets[-1])[::-1]
        )[::-1]
        right = (
            np.minimum(offsets[row_idx + 1] - self.parsing.width, next_unique - 1)
            - positions
        )
        return row_idx, np.minimum(left, reach), np.minimum(right, reach)

    def _fingerprints(self, sites: np.ndarray) -> np.ndarray:
        ends = sites["at"] + self.parsing.width + sites["right"]
        return mix64(self.texts.hashes(sites["at"] - sites["left"], ends))

    def _split(
        self, sites: np.ndarray, is_hot: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split each hot trigger's context into one per window, sharded by the window's hash."""
        window_counts = sites["left"] + sites["right"] - self.parsing.reach + 1
        parent_idx, window_idx = ragged_indices(np.where(is_hot, window_counts, 1))
        parts = sites[parent_idx]
        is_split = is_hot[parent_idx]
        parts["left"] -= window_idx
        parts["right"][is_split] = self.parsing.reach - parts["left"][is_split]
        parts["route"][is_split] = self._fingerprints(parts[is_split])
        return parent_idx, parts

    def contexts(self) -> np.ndarray:
        """Return the contexts to look up with their bytes, trigger-aligned and zero-padded."""
        parsing, requests = self.parsing, self.asked
        relative_offsets = np.arange(-parsing.reach, parsing.window)
        padded = np.pad(self.texts.data, (parsing.reach, parsing.window))
        text = sliding_window_view(padded, len(relative_offsets))[requests["at"]]
        text *= relative_offsets >= -requests["left"][:, None]
        text *= relative_offsets - parsing.width < requests["right"][:, None]
        columns = (requests["doc_id"], requests["left"], requests["right"], text)
        return build_records(parsing.context, *columns)

    def repeats(self, responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of duplicate spans, given the responses to ``contexts``."""
        part_extents = self._part_copies.spread(
            receive_responses(responses, EXTENT_DTYPE, self.shards)
        )
        merged_extents = _merge_extents(
            self._whole_of,
            part_extents["left"],
            part_extents["right"],
            len(self._copies.first),
        )
        extents = self._copies.spread(merged_extents)
        has_duplicate = extents["left"] != NO_EXTENT
        positions = self.sites["at"][has_duplicate]
        extents = extents[has_duplicate]
        return (
            positions - extents["left"],
            positions + self.parsing.width + extents["right"],
        )


@dataclass
class _DedupJob:
    """The executor-side steps of the job, in execution order."""

    parsing: ParsingConfig
    count_shards: int
    sort_shards: int
    hot_occurrences: int
    whole_characters: bool

    def hashed_triggers(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        positions = self.parsing.triggers(texts)
        return positions, texts.hashes(positions, positions + self.parsing.width)

    def send_triggers(self, block_id: int, documents: pa.Table) -> pa.Table:
        _, hashes = self.hashed_triggers(TextBatch(documents["text"]))
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        # 32 bits of the hash are enough: a collision only sends a few extra contexts to be sorted.
        partial_counts = build_records(COUNT_DTYPE, unique_hashes, counts)
        return send(
            block_id, assign_shards(unique_hashes, self.count_shards), partial_counts
        )

    def count(self, shard_id: int, requests: pa.Table) -> pa.Table:
        block_ids, partial_counts = receive_records(requests, COUNT_DTYPE)
        trigger_idx = np.unique(partial_counts["fingerprint"], return_inverse=True)[1]
        counts = totals(trigger_idx, partial_counts["count"])
        frequency = np.select(
            [counts == 1, counts < self.hot_occurrences], [UNIQUE, SHARED], HOT
        )
        return send(shard_id, block_ids, frequency.astype(FREQUENCY_DTYPE)[trigger_idx])

    def send_contexts(
        self, block_id: int, documents: pa.Table, responses: pa.Table
    ) -> pa.Table:
        candidates = _BlockContexts(self, documents, responses)
        return send(block_id, candidates.shards, candidates.contexts())

    def find_repeats(self, shard_id: int, requests: pa.Table) -> pa.Table:
        block_ids, received = receive_records(requests, self.parsing.context)
        content = np.column_stack(
            [received["left"], received["right"], received["text"]]
        )
        groups = _ContextGroups(rows_to_sort_keys(content), received)
        contexts = received[groups.first]
        context_idx, trigger_offset, is_run_start = self.parsing.corpus_order(contexts)
        doc_ids = contexts["doc_id"][context_idx]
        min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_run_start))
        is_duplicate = doc_ids > min_doc_ids[np.cumsum(is_run_start) - 1]
        context_idx = context_idx[is_duplicate]
        trigger_offset = trigger_offset[is_duplicate]
        extents = _merge_extents(
            context_idx,
            trigger_offset,
            self.parsing.reach - trigger_offset,
            len(contexts),
        )
        return send(shard_id, block_ids, groups.spread(extents))

    def cut(self, block_id: int, documents: pa.Table, responses: pa.Table) -> pa.Table:
        candidates = _BlockContexts(
            self, documents, responses.filter(~pc.field("is_extent"))
        )
        texts = candidates.texts
        starts, ends = candidates.repeats(responses.filter(pc.field("is_extent")))
        if self.whole_characters:
            starts, ends = _expand_to_char_boundaries(texts, starts, ends)
        coverage = np.zeros(len(texts.data) + 1, np.int32)
        np.add.at(coverage, starts, np.int32(1))
        np.add.at(coverage, ends, np.int32(-1))
        is_removed = np.cumsum(coverage, out=coverage)[:-1] > 0

        runs = texts.runs(is_removed)
        kept_offsets = (
            texts.offsets - sizes_to_offsets(runs.ends - runs.starts)[runs.bounds]
        )
        buffers = [
            None,
            pa.py_buffer(kept_offsets),
            pa.py_buffer(texts.data[~is_removed]),
        ]
        kept_texts = pa.Array.from_buffers(pa.large_binary(), len(documents), buffers)
        text_starts = np.repeat(texts.offsets[:-1], runs.counts)
        span_offsets = [runs.starts - text_starts, runs.ends - text_starts]
        spans = pa.StructArray.from_arrays(span_offsets, ["start", "end"])
        return pa.table(
            {
                "document": documents["document"],
                "kept": kept_texts.cast(pa.binary()),
                "removed": pa.ListArray.from_arrays(runs.bounds, spans),
            }
        )


def _expand_to_char_boundaries(
    texts: TextBatch, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_continuation = np.append(texts.data & 0xC0 == 0x80, False)
    is_continuation[texts.offsets] = False
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return starts, ends
