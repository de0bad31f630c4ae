"""Vectorized BPE token counting.

The distinct pre-tokens of a batch of texts are stored in one ragged array of symbols. Each
iteration finds the lowest-rank pair in every pre-token and merges all of them at once. A pre-token
with no merges left is removed from the array, and its remaining symbols are its tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tapeline.llm.arrays import sizes_to_offsets, run_start_mask, segment_sums, totals
from tapeline.llm.documents import with_text_metrics
from tapeline.llm.texts import TextBatch

CHUNK_BYTES = 8 * 2**20
MAX_CACHE_BYTES = 24 * 2**20
CHUNKS_PER_BATCH = 2**15
NO_MERGE = np.iinfo(np.int32).max
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
UNICODE_SPACE_MARKERS = (0xC2, 0x80, 0x81, 0x9A)
PROBE_CHUNKS = ("It's", "  42,", "\n\tÉté", " 語", " ")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens`` using a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

    No special tokens are added, and no truncation or padding is applied. A special token inside a
    text counts as one token. Only the driver needs access to the file.

    Null and empty texts have zero tokens. Long texts and words are counted in full. Ties between
    overlapping pairs go to the leftmost pair. Duplicate rows are counted too, and empty input gives
    empty output. Other columns are preserved, but an existing ``n_tokens`` is overwritten.
    """
    counter = TokenCounter(Path(tokenizer_file).read_text(encoding="utf-8"))
    # Broadcast the counter so that it and its cache are reused across tasks.
    counter_bc = docs.sparkSession.sparkContext.broadcast(counter)
    return with_text_metrics(
        docs,
        lambda texts: {"n_tokens": counter_bc.value.count(texts)},
        "n_tokens long",
        CHUNK_BYTES,
    )


class MergeTable:
    """BPE merge rules for pre-tokens in the byte-level alphabet (one character per byte)."""

    def __init__(self, model: dict):
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in pairs], dtype="i8"
        )
        self._merged = np.array([ids[left + right] for left, right in pairs], np.int64)
        alphabet = [token for token in ids if len(token) == 1]
        self._symbols = np.zeros((2, max(map(ord, alphabet)) + 1), np.int64)
        for char in alphabet:
            self._symbols[:, ord(char)] = ids[char], ids[char + suffix]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right).astype(np.int32)
        return np.where(ranks < 0, NO_MERGE, ranks)

    def count(self, pre_tokens: Sequence[str]) -> np.ndarray:
        """Return the token count of each non-empty pre-token after applying all merges."""
        sizes = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)
        is_last = np.zeros(len(code_points), bool)
        is_last[np.cumsum(sizes) - 1] = True
        symbols = self._symbols[is_last.view(np.uint8), code_points]
        # Merge rank of the pair starting at each symbol.
        ranks = np.where(is_last, NO_MERGE, self._ranks(symbols, np.roll(symbols, -1)))

        counts = sizes.copy()
        active = np.arange(len(sizes))
        while len(active):
            offsets = sizes_to_offsets(sizes)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            has_merge = min_ranks != NO_MERGE
            keep_mask = np.repeat(has_merge, sizes)
            merge_idx = _drop_overlapping_merges(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, sizes)))
            )
            symbols[merge_idx], is_last[merge_idx] = (
                self._merged[ranks[merge_idx]],
                is_last[merge_idx + 1],
            )
            keep_mask[merge_idx + 1] = False
            ranks[merge_idx] = NO_MERGE

            active = active[has_merge]
            sizes = (sizes - np.diff(np.searchsorted(merge_idx, offsets)))[has_merge]
            counts[active] = sizes
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            is_last = is_last[keep_idx]
            ranks = ranks[keep_idx]
            merge_idx = np.searchsorted(keep_idx, merge_idx)
            stale_idx = np.concatenate([merge_idx - 1, merge_idx])
            stale_idx = stale_idx[~is_last[stale_idx]]
            ranks[stale_idx] = self._ranks(symbols[stale_idx], symbols[stale_idx + 1])
        return counts


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, e.g. when merging ``aa`` in ``aaaaa``."""
    idx = np.arange(len(positions))
    run_start = np.maximum.accumulate(np.where(run_start_mask(positions - idx), idx, 0))
    return positions[(idx - run_start) % 2 == 0]


class TokenCounter:
    """Count tokens per text, running the normalizer and pre-tokenizer on each distinct chunk.

    Counts for the first ``MAX_CACHE_BYTES`` of chunks are cached for later batches.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        added_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        if not _is_plain_byte_bpe(spec) or not self._splits_at_spaces():
            raise ValueError(
                "only byte-level BPE that splits at white space can be counted"
            )
        self._merges = MergeTable(spec["model"])
        self._known = pa.array([], pa.large_string())
        self._known_counts = np.zeros(0, np.int64)

    def _pre_tokens(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [pre_token for pre_token, _ in self._splitter.pre_tokenize_str(text)]

    def _splits_at_spaces(self) -> bool:
        chunk_pre_tokens = [
            pre_token for chunk in PROBE_CHUNKS for pre_token in self._pre_tokens(chunk)
        ]
        return chunk_pre_tokens == self._pre_tokens("".join(PROBE_CHUNKS))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks, offsets = _split_into_chunks(TextBatch(texts))
        n_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, chunks]).dictionary_encode()
        batch_starts = range(n_cached, len(encoded.dictionary), CHUNKS_PER_BATCH)
        uncached_batches = (
            encoded.dictionary.slice(start, CHUNKS_PER_BATCH).to_pylist()
            for start in batch_starts
        )
        counts = np.concatenate(
            [self._known_counts, *map(self._count_chunks, uncached_batches)]
        )
        if encoded.dictionary.nbytes <= MAX_CACHE_BYTES:
            self._known, self._known_counts = encoded.dictionary, counts
        return segment_sums(counts[encoded.indices.to_numpy()[n_cached:]], offsets)

    def _count_chunks(self, chunks: list[str]) -> np.ndarray:
        pre_token_to_id: dict[str, int] = {}
        chunk_ids = []
        pre_token_ids = []
        special_counts = []
        for chunk_id, chunk in enumerate(chunks):
            segments = self._special.split(chunk)
            special_counts.append(len(segments) - 1)
            for text in segments:
                for pre_token in self._pre_tokens(text):
                    chunk_ids.append(chunk_id)
                    pre_token_ids.append(
                        pre_token_to_id.setdefault(pre_token, len(pre_token_to_id))
                    )
        counts = self._merges.count(list(pre_token_to_id))[pre_token_ids]
        return (
            totals(np.array(chunk_ids, np.int64), counts, len(chunks)) + special_counts
        )


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        model["type"] == "BPE"
        and "ByteLevel" in json.dumps(spec["pre_tokenizer"])
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(token[flag] for token in spec["added_tokens"] for flag in flags)
    )


def _split_into_chunks(texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
    """Split texts where whitespace begins, a boundary that no pre-token crosses.

    Returns the chunks and each text's offset into them.
    """
    in_word = texts.in_words()
    word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
    is_boundary = np.zeros(len(in_word) + 1, bool)
    is_boundary[word_ends] = ~np.isin(texts.data[word_ends - 2], UNICODE_SPACE_MARKERS)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(texts.data)]
    chunks = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
    return chunks, np.searchsorted(boundaries, texts.offsets)
