"""Detect benchmark contamination in training documents using spaced seeds, in pure Spark SQL.

A *mask* such as ``11101011`` hashes the words at its 1 positions and skips those at its 0 positions
(Ma, Tromp and Li, "PatternHunter", 2002). Documents and benchmark items are hashed at every
position and joined on the resulting *seeds*. Each hit gives a candidate alignment of an item with
a document, which is verified by comparing the surrounding words. The masks are chosen so that every
overlap produces a hit, regardless of where its substitutions occur.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_remove,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tapeline.llm.documents import nest_columns, unnest_columns, sanitized_text
from tapeline.operators.lookup import LookupTable
from tapeline.workspace import materialize

BETWEEN_WORDS = r"[^\p{L}\p{N}]+"
# Composite key that distinguishes rows even when ids are null or duplicated.
ROW_KEY = ["id_key", "text_key"]
# Bloom filter layout: the number of 64-bit cells, and the seed shifts that each select one bit.
FILTER_CELLS = 2**21
FILTER_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class SeedConfig:
    """Spaced seed settings.

    An overlap is ``window`` aligned words with at most ``substitutions`` mismatches.
    """

    masks: tuple[str, ...] = ("11101011", "110100111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.places
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"no mask finds an overlap whose words {mismatches} differ"
                )

    @property
    def places(self) -> list[list[int]]:
        """The word offsets that each mask hashes."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return one row per alignment at which a document overlaps a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text``. The result has ``doc_id``, ``item_id``,
    ``first_word`` (the overlap's 0-based word offset in the document), ``n_words`` (its length) and
    ``n_matched`` (its number of matching words). Words are lowercased runs of letters and digits.
    An item shorter than the window must match exactly and in full, and an item shorter than every
    mask is ignored. Duplicate documents or items do not produce duplicate overlaps.
    """
    return _compute_overlaps(docs, benchmark, config).drop(*ROW_KEY)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Add ``contaminated``, ``n_overlaps``, and the best overlap's ``item_id`` and ``n_matched``.

    Overlaps are defined as in ``find_overlaps``. The best one has the most matching words, with
    ties broken by lowest ``item_id``. Null or empty texts and items never match, and long ones are
    not truncated. Each row is checked against its own text, even if its id is null or duplicated.
    An empty benchmark flags nothing, and empty input returns an empty result. Input columns are
    preserved unless an output column has the same name.
    """
    best_overlap = F.min(
        struct((-col("n_matched")).alias("rank"), "item_id", "n_matched")
    )
    overlaps_by_row = _compute_overlaps(docs, benchmark, config).groupBy(*ROW_KEY)
    overlap_stats = LookupTable(
        overlaps_by_row.agg(count("*").alias("n"), best_overlap.alias("largest")),
        ROW_KEY,
    )
    return unnest_columns(
        overlap_stats.join(nest_columns(docs, **_row_key()), "id_key", "left"),
        contaminated=isnotnull("n"),
        n_overlaps=coalesce("n", lit(0)),
        item_id=col("largest.item_id"),
        n_matched=coalesce("largest.n_matched", lit(0)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag and return the rest unchanged."""
    contaminated_keys = LookupTable(
        _compute_overlaps(docs, benchmark, config).select(*ROW_KEY).distinct(), ROW_KEY
    )
    return unnest_columns(
        contaminated_keys.join(nest_columns(docs, **_row_key()), "id_key", "left_anti")
    )


def _row_key() -> dict[str, Column]:
    return {"id_key": xxhash64("doc_id"), "text_key": xxhash64("text")}


def _tokenize_words() -> Column:
    return array_remove(split(lower(sanitized_text()), BETWEEN_WORDS), "")


def _generate_seeds(rows: DataFrame, keys: list[str], config: SeedConfig) -> DataFrame:
    """Generate a ``seed`` for each mask at every ``position`` in ``words`` where the mask fits."""
    words = col("words")
    position = col("position")
    seeds = [
        when(
            position + offsets[-1] < size(words),
            xxhash64(
                lit(mask_index), *(get(words, position + offset) for offset in offsets)
            ),
        )
        for mask_index, offsets in enumerate(config.places)
    ]
    positions_df = rows.withColumn("position", explode(sequence(lit(0), size(words))))
    seeds_df = positions_df.select(
        *keys, position, explode(array(*seeds)).alias("seed")
    )
    return seeds_df.filter(isnotnull("seed"))


def _prefilter_seeds(seeds: DataFrame, index: DataFrame) -> DataFrame:
    """Filter seeds with a broadcast Bloom filter of the index, without shuffling them.

    Every seed in the index passes. The filter has at most ``FILTER_CELLS`` rows regardless of index
    size. For a benchmark of ten million words, the false positive rate is about 5%.
    """
    cell = pmod("seed", lit(FILTER_CELLS)).alias("cell")
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in FILTER_SHIFTS
    )
    bitmask = expr(" | ".join(bit_exprs))
    bloom_filter = index.groupBy(cell).agg(bit_or(bitmask).alias("known"))
    joined_df = seeds.select("*", cell).join(broadcast(bloom_filter), "cell")
    return joined_df.filter(col("known").bitwiseAND(bitmask) == bitmask).select(
        *seeds.columns
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig
) -> DataFrame:
    items = benchmark.select("item_id", _tokenize_words().alias("words")).distinct()
    items = materialize(items.withColumn("item_key", xxhash64("item_id", "words")))
    item_seeds = _generate_seeds(items, ["item_key"], config).withColumnRenamed(
        "position", "item_position"
    )
    index = LookupTable(item_seeds, ["seed"])

    keyed_docs = docs.select("doc_id", "text").withColumns(_row_key())
    doc_seeds = _generate_seeds(
        keyed_docs.withColumn("words", _tokenize_words()), ROW_KEY, config
    )
    if not index.is_broadcast:
        doc_seeds = materialize(_prefilter_seeds(doc_seeds, index.table))
    shift = (col("position") - col("item_position")).alias("shift")
    hits = index.join(doc_seeds, "position").select(*ROW_KEY, "item_key", shift)

    item_words = LookupTable(
        items.withColumnRenamed("words", "item_words"), ["item_key"]
    )
    alignments = materialize(item_words.join(hits.distinct(), "id_key"))
    candidate_keys = LookupTable(alignments.select(*ROW_KEY).distinct(), ROW_KEY)
    candidate_docs = candidate_keys.join(keyed_docs, "id_key", "left_semi")
    tokenized_docs = candidate_docs.distinct().select(
        *ROW_KEY, "doc_id", _tokenize_words().alias("words")
    )
    return _verify_alignments(alignments.join(tokenized_docs, ROW_KEY), config)


def _verify_alignments(alignments: DataFrame, config: SeedConfig) -> DataFrame:
    """Keep alignments that contain a span of the required length within the mismatch limit."""
    doc_words = col("words")
    item_words = col("item_words")
    shift = col("shift")
    aligned_start, end = greatest(-shift, lit(0)), least(
        size(item_words), size(doc_words) - shift
    )
    mismatches = F.filter(
        sequence(aligned_start, end - 1),
        lambda i: item_words[i] != doc_words[i + shift],
    )
    is_short_item = size(item_words) < config.window
    compared_df = alignments.select(
        *ROW_KEY,
        "doc_id",
        "item_id",
        shift,
        least(size(item_words), lit(config.window)).alias("needed"),
        when(is_short_item, 0).otherwise(config.substitutions).alias("allowed"),
        concat(array(aligned_start - 1), mismatches, array(end)).alias("stops"),
    )
    boundaries = col("stops")

    def longest_span_after(boundary: Column, i: Column) -> Column:
        span_end = boundaries[least(i + col("allowed") + 1, size(boundaries) - 1)]
        return struct((boundary + 1).alias("start"), span_end.alias("end"))

    spans = transform(boundaries, longest_span_after)
    valid_spans = F.filter(
        spans, lambda span: span["end"] - span["start"] >= col("needed")
    )
    start, end = array_min("stretches.start"), array_max("stretches.end")
    num_mismatches = size(
        F.filter(boundaries, lambda boundary: (boundary >= start) & (boundary < end))
    )
    return (
        compared_df.withColumn("stretches", valid_spans)
        .filter(size("stretches") > 0)
        .select(
            *ROW_KEY,
            "doc_id",
            "item_id",
            (start + shift).alias("first_word"),
            (end - start).alias("n_words"),
            (end - start - num_mismatches).alias("n_matched"),
        )
    )
