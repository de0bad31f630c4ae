"""Text batches stored as a single byte array, so tasks never loop over words in Python."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapeline.llm.arrays import (
    ODD_MULTIPLIER,
    sizes_to_offsets,
    mix64,
    ragged_indices,
    run_start_mask,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_OVERHEAD_BYTES = 64
SPANS_PER_BATCH = 2**16
LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


@dataclass
class Spans:
    """Byte ranges in a batch. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)


class TextBatch:
    """UTF-8 texts concatenated in ``data`` and delimited by ``offsets``. Nulls are treated as empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        size = offsets[-1] - offsets[0]
        padded = np.zeros(size + 8, np.uint8)
        padded[:size] = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self._padded = padded
        self.data = padded[:size]
        self.offsets = offsets - offsets[0]

    def numbers(self, width: int) -> np.ndarray:
        """View the ``width`` bytes (1, 2, 4 or 8) at each offset as a little-endian unsigned integer."""
        return np.ndarray(len(self.data), f"<u{width}", self._padded, strides=(1,))

    def in_words(self) -> np.ndarray:
        """Return a mask of bytes that are not ASCII whitespace."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    def words(self) -> Spans:
        """Return the spans that match ``WORD_PATTERN``."""
        return self.runs(self.in_words())

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range. Ranges can be any length but must be non-empty."""
        result = np.empty(len(starts), np.uint64)
        for batch_start in range(0, len(starts), SPANS_PER_BATCH):
            batch = slice(batch_start, batch_start + SPANS_PER_BATCH)
            result[batch] = self._hashes(starts[batch], ends[batch] - starts[batch])
        return result

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = self.numbers(8)
        hashes = mix64(
            (uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + mix64(lengths)
        )
        long_idx = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_idx] - 1) // 8
        span_idx, chunk_idx = ragged_indices(extra_chunks)
        span_idx = long_idx[span_idx]
        byte_offset = 8 * chunk_idx + 8
        chunks = (
            uint64_view[starts[span_idx] + byte_offset]
            & LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - byte_offset, 8)]
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(chunks + mix64(-byte_offset)), sizes_to_offsets(extra_chunks)[:-1]
        )
        return hashes


def window_hashes(
    word_hashes: np.ndarray, words_remaining: np.ndarray, width: int
) -> np.ndarray:
    """Hash the ``width``-word window starting at each word, truncated to ``words_remaining``."""
    hashes = word_hashes.copy()
    for step in range(1, min(width, len(word_hashes))):
        extended = hashes[:-step] * ODD_MULTIPLIER + word_hashes[step:]
        np.copyto(hashes[:-step], extended, where=words_remaining[:-step] > step)
    return mix64(hashes)


def iter_chunk_slices(
    column: pa.Array | pa.ChunkedArray, chunk_bytes: int
) -> Iterator[slice]:
    """Split a column into balanced slices that exceed ``chunk_bytes`` by at most one text."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    offsets = sizes_to_offsets(sizes + ROW_OVERHEAD_BYTES)
    num_chunks = -(-offsets[-1] // chunk_bytes)
    chunk_starts = np.flatnonzero(
        run_start_mask(offsets[:-1] * num_chunks // max(offsets[-1], 1))
    ).tolist()
    return (
        slice(start, stop) for start, stop in pairwise([*chunk_starts, len(column)])
    )
