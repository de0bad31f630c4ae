"""Per-text counts used by the quality heuristics. None of them requires a word list."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapeline.llm.arrays import (
    distinct,
    mix64,
    stable_argsort,
    ragged_indices,
    run_start_mask,
    segment_sums,
)
from tapeline.llm.documents import with_text_metrics
from tapeline.llm.texts import Spans, TextBatch, window_hashes

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".?"
REPEAT_WINDOW = 8
SHORT_WORD_CHARACTERS = 3

SIGNALS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of SYMBOLS",
    "n_dup_lines": "lines that have a word and equal an earlier line",
    "n_repeat_words": "words in windows of REPEAT_WINDOW words that occur twice or more",
    "n_lines": "lines that have a word",
    "n_distinct_words": "words that no earlier word equals",
    "n_stutters": "words that equal the word before them",
    "n_short_words": "words with a letter and at most SHORT_WORD_CHARACTERS characters",
    "n_letterless_words": "words of ASCII characters other than letters",
    "n_marked_words": "words that end in a symbol or an exclamation mark",
    "n_shouted_words": "words with two ASCII capitals or more, and no small ASCII letter",
    "n_sentences": "words that end in one of SENTENCE_ENDS",
    "n_letters": "ASCII letters and all characters beyond ASCII",
}

# Byte classes. A non-ASCII character is one UTF-8 lead byte (WIDE) plus continuation bytes (CONTINUED).
OTHER, SMALL, CAPITAL, WIDE, CONTINUED, DIGIT, SYMBOL, EXCLAMATION, STOP = range(9)
BYTE_CLASSES = np.full(256, OTHER, np.uint8)
for _kind, _bytes in {
    SMALL: string.ascii_lowercase.encode(),
    CAPITAL: string.ascii_uppercase.encode(),
    WIDE: range(0xC0, 0x100),
    CONTINUED: range(0x80, 0xC0),
    DIGIT: string.digits.encode(),
    SYMBOL: SYMBOLS.encode(),
    EXCLAMATION: b"!",
    STOP: SENTENCE_ENDS.encode(),
}.items():
    BYTE_CLASSES[list(_bytes)] = _kind


def with_text_signals(docs: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` columns, computed over each full text. All are 0 for a null text."""
    return with_text_metrics(
        docs, measure, ", ".join(f"{name} long" for name in SIGNALS)
    )


class Words:
    """A tokenized batch of texts, with word ``spans``, ``hashes`` and each word's ``row`` index."""

    def __init__(self, column: pa.Array):
        self.texts = TextBatch(column)
        self.kinds = np.frombuffer(
            self.texts.data.tobytes().translate(BYTE_CLASSES.tobytes()), np.uint8
        )
        self.spans = self.texts.words()
        self.hashes = self.texts.hashes(self.spans.starts, self.spans.ends)
        self.row, self.place = ragged_indices(self.spans.counts)

    def count(self, byte_class: int) -> np.ndarray:
        """Count the bytes of ``byte_class`` in each word. Not valid for ``OTHER``."""
        return np.add.reduceat(
            self.kinds == byte_class, self.spans.starts, dtype=np.int32
        )

    def stutters(self) -> np.ndarray:
        """Return a mask of words that equal the previous word in the same text."""
        return ~run_start_mask(self.hashes) & (self.place > 0)

    def in_repeats(self, ngram_size: int) -> np.ndarray:
        """Return a mask of words in an n-gram that occurs more than once in the same text."""
        words_remaining = self.spans.counts[self.row] - self.place
        starts = np.flatnonzero(words_remaining >= ngram_size)
        keys = window_hashes(self.hashes, words_remaining, ngram_size)[starts] + mix64(
            self.row[starts]
        )
        ngram_ids = distinct(keys)[1]
        is_repeated = np.zeros(len(self.hashes), bool)
        is_repeated[
            starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(ngram_size)
        ] = True
        return is_repeated


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``SIGNALS`` for a batch of texts."""
    words = Words(column)
    texts = words.texts
    spans = words.spans
    num_rows = len(column)
    n_chars = spans.ends - spans.starts - words.count(CONTINUED)
    n_lower = words.count(SMALL)
    n_upper = words.count(CAPITAL)
    n_letters = n_lower + n_upper + words.count(WIDE)
    last_class = words.kinds[spans.ends - 1]
    per_word = {
        "word_chars": n_chars,
        "n_repeat_words": words.in_repeats(REPEAT_WINDOW),
        "n_stutters": words.stutters(),
        "n_short_words": (n_chars <= SHORT_WORD_CHARACTERS) & (n_letters > 0),
        "n_letterless_words": n_letters == 0,
        "n_marked_words": (last_class == SYMBOL) | (last_class == EXCLAMATION),
        "n_shouted_words": (n_upper > 1) & (n_lower == 0),
        "n_sentences": last_class == STOP,
        "n_letters": n_letters,
    }
    line_row_idx, line_hashes = _hash_nonblank_lines(texts, spans)
    n_lines = np.bincount(line_row_idx, minlength=num_rows)
    return {
        name: segment_sums(values, spans.bounds) for name, values in per_word.items()
    } | {
        "n_words": spans.counts,
        "n_symbols": segment_sums(words.kinds == SYMBOL, texts.offsets),
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - _count_distinct_per_row(line_row_idx, line_hashes, num_rows),
        "n_distinct_words": _count_distinct_per_row(words.row, words.hashes, num_rows),
    }


def _hash_nonblank_lines(
    texts: TextBatch, word_spans: Spans
) -> tuple[np.ndarray, np.ndarray]:
    lines = texts.runs(texts.data != ord("\n"))
    has_words = np.searchsorted(word_spans.starts, lines.ends) > np.searchsorted(
        word_spans.starts, lines.starts
    )
    return ragged_indices(lines.counts)[0][has_words], texts.hashes(
        lines.starts[has_words], lines.ends[has_words]
    )


def _count_distinct_per_row(
    row_idx: np.ndarray, hashes: np.ndarray, num_rows: int
) -> np.ndarray:
    keys = hashes + mix64(row_idx)
    order = stable_argsort(keys)
    return np.bincount(row_idx[order[run_start_mask(keys[order])]], minlength=num_rows)
