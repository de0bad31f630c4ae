"""Exact Jaccard similarity join on word n-grams, using prefix filtering.

The filters follow Xiao et al., "Efficient similarity joins for near duplicate detection" (2008).
Each document's shingles are sorted by ascending document frequency. Two similar sets must then
share a shingle among their first few, the *prefix*. Sets are joined on prefix shingles, candidates
are pruned by length, position and suffix filters, and each remaining pair is verified once.

Large groups of exact or near duplicates are not expanded into all pairs. Identical sets are
deduplicated to one representative. When many near duplicates share a prefix shingle, each is first
compared with the group's most central member, its *leader*; after that, only pairs that are not
yet connected are considered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from tapeline.llm.arrays import (
    sizes_to_offsets,
    counted,
    distinct,
    mix64,
    ragged_indices,
    segment_sums,
    totals,
)
from tapeline.llm.documents import nest_columns, unnest_columns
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
from tapeline.llm.texts import TextBatch, window_hashes
from tapeline.operators.components import component_roots
from tapeline.operators.lookup import LookupTable
from tapeline.workspace import materialize

TALLY = np.dtype([("fingerprint", "u4"), ("documents", "u4")])
# A shingle's frequency band: 2 * log2(document frequency), so 0 if it occurs in only one document.
BAND = np.dtype("u1")
BAND_BITS = 6
HASH_BITS = 63 - BAND_BITS
PARITY_WORDS = 4
SUFFIX_PARTS = 16
# A prefix shingle with more unconnected pairs than this triggers a round of leader comparisons.
CROWDED_PAIRS = 1_000
TILE_SETS = 1_024
SETS = (
    "doc_id long, size long, digest struct<low: long, high: long>, "
    "shared array<long>, prefix int, parity array<long>"
)
VERDICTS = "left_id long, right_id long, similarity double"


def find_similar_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster similar documents, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    A document's shingle set is its distinct n-grams of ``shingle_words`` words, with A-Z
    lowercased; a shorter text is a single shingle. Two documents match if the Jaccard similarity
    of their sets is at least ``threshold``. ``component_id`` is the lowest id in the document's
    connected component of matches.

    A null or blank text has an empty set and never matches. Long texts are not truncated. Rows
    with the same ``doc_id`` are treated as one document with the union of their matches. A row
    with a null id never matches and has a null component. Empty input returns an empty result, and
    other columns are ignored.
    """
    with ScratchStore(docs.sparkSession) as scratch:
        similarity_join = _SimilarityJoin(
            docs, shingle_words, threshold, block_bytes, scratch
        )
        roots = similarity_join.component_roots().toDF("set_id", "root")
        component_id = coalesce("root", "doc_id").alias("component_id")
        joined_df = similarity_join.sets.join(
            roots, col("doc_id") == col("set_id"), "left"
        )
        return materialize(
            joined_df.select("doc_id", col("size").alias("n_shingles"), component_id)
        )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return matching pairs as ``left_id < right_id`` with their ``similarity``.

    Matches are defined as in ``find_similar_groups``. Documents with identical sets are paired
    only with the lowest id among them, which represents them in all matches with other sets.
    """
    with ScratchStore(docs.sparkSession) as scratch:
        similarity_join = _SimilarityJoin(
            docs, shingle_words, threshold, block_bytes, scratch
        )
        members = similarity_join.postings.withColumn("group", col("set.id"))
        scored_pairs = similarity_join.verify(
            similarity_join.candidates(members, members)
        )
        return materialize(scored_pairs.dropna().unionByName(similarity_join.copies))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all its columns, from each ``find_similar_groups`` component.

    The row with the lowest ``doc_id`` is kept, with ties broken by the text that sorts first. Rows
    with a null id are always kept.
    """
    groups = find_similar_groups(docs, shingle_words, threshold)
    representatives = groups.filter(col("doc_id") == col("component_id"))
    nested_df = nest_columns(docs, doc_id=col("doc_id"))
    first_row = min_by("document", coalesce("document.text", lit(""))).alias("document")
    deduplicated_df = (
        nested_df.join(representatives, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
    )
    return unnest_columns(
        deduplicated_df.unionByName(nested_df.filter(isnull("doc_id")))
    )


class _SimilarityJoin:
    """Holds a corpus's materialized shingle sets and implements the stages of their self-join."""

    def __init__(
        self,
        docs: DataFrame,
        words: int,
        threshold: float,
        block_bytes: int,
        scratch: ScratchStore,
    ):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be in (0, 1]"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.scratch = scratch

        texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        blocks = DocumentBlocks.store(texts, scratch, block_bytes)
        builder = _ShingleSetBuilder(
            words, self.threshold, blocks.shards(2 * block_bytes)
        )
        bands = scratch.store(
            blocks.exchange(blocks.ask(builder.send_shingles), builder.count)
        )
        self.sets = scratch.store(blocks.resume(bands, builder.order, SETS))
        scratch.free(blocks.table, bands)

        eligible_sets = self.sets.filter((col("prefix") > 0) & isnotnull("doc_id"))
        duplicate_digests = (
            eligible_sets.groupBy("digest")
            .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
            .filter(col("copies") > 1)
        )
        annotated_sets = LookupTable(duplicate_digests.drop("copies"), ["digest"]).join(
            eligible_sets, "doc_id", "left"
        )
        is_duplicate = coalesce("first_id", "doc_id") != col("doc_id")
        duplicate_pairs = annotated_sets.filter(is_duplicate).select(
            "first_id", "doc_id", lit(1.0)
        )
        self.copies = scratch.store(
            duplicate_pairs.toDF("left_id", "right_id", "similarity")
        )
        self.distinct = scratch.store(
            annotated_sets.filter(~is_duplicate).dropDuplicates(["digest"])
        )

    @property
    def postings(self) -> DataFrame:
        """The inverted index: one row per ``shingle`` in the prefix of each distinct ``set``."""
        entries = self.distinct.select(
            "doc_id",
            "size",
            "parity",
            F.size("shared").alias("n_shared"),
            posexplode(F.slice("shared", 1, col("prefix"))).alias("place", "shingle"),
        )
        num_remaining = col("n_shared") - col("place")
        summary = struct(
            (col("size") - num_remaining).alias("position"),
            col("doc_id").alias("id"),
            "size",
            *(col("parity")[i].alias(f"parity{i}") for i in range(PARITY_WORDS)),
        )
        return entries.select("shingle", summary.alias("set"))

    def component_roots(self) -> DataFrame:
        """Map each matched ``doc_id`` to the lowest id in its component, omitting self-mappings."""
        scored_pairs = self.copies.limit(0)
        roots = _matched_pairs(scored_pairs)
        members = self.postings.withColumn("group", col("set.id"))
        unconnected = self._outsiders(members)
        while _has_too_many_pairs(unconnected):
            new_pairs = self.scratch.store(
                self.verify(self._leader_pairs(unconnected, scored_pairs))
            )
            scored_pairs = scored_pairs.unionByName(new_pairs)
            if _matched_pairs(new_pairs).isEmpty():
                break
            roots = component_roots(roots.union(_matched_pairs(new_pairs)))
            members = self.postings.join(
                roots, col("set.id") == col("node"), "left"
            ).select("shingle", "set", coalesce("root", "set.id").alias("group"))
            unconnected = self._outsiders(members)
        remaining_pairs = self.verify(
            _unverified_pairs(self.candidates(unconnected, members), scored_pairs)
        )
        final_edges = _matched_pairs(
            self.scratch.store(remaining_pairs).unionByName(self.copies)
        )
        return component_roots(roots.union(final_edges))

    def _outsiders(self, members: DataFrame) -> DataFrame:
        """Return the postings that are not connected to their shingle's ``leader``.

        The leader is the set with the fewest rarer shingles, which among near duplicates is the
        original.
        """
        leaders = members.groupBy("shingle").agg(
            F.min(struct("set", "group")).alias("leader"),
            F.count("*").alias("n_members"),
        )
        # Materialize first: AQE can't split a skewed key in a join that includes an aggregate.
        with_leaders = members.join(
            self.scratch.store(leaders.filter(col("n_members") > 1)), "shingle"
        )
        return self.scratch.store(
            with_leaders.filter(col("group") != col("leader.group"))
        )

    def _leader_pairs(
        self, unconnected: DataFrame, scored_pairs: DataFrame
    ) -> DataFrame:
        """Pair each unconnected set with at most one new leader, from its largest posting list."""
        member, leader = col("set"), col("leader.set")
        pairs = unconnected.filter(self._may_link(member, leader)).select(
            member["id"].alias("id"),
            (-col("n_members")).alias("rank"),
            *_ordered_pair(member, leader),
        )
        best_pair = F.min(struct("rank", "left_id", "right_id")).alias("best")
        selected_pairs = (
            _unverified_pairs(pairs, scored_pairs).groupBy("id").agg(best_pair)
        )
        return selected_pairs.select("best.left_id", "best.right_id").distinct()

    def candidates(self, probes: DataFrame, members: DataFrame) -> DataFrame:
        """Return distinct pairs from different groups that share a shingle and pass the filters.

        To handle skew, the join for a frequent shingle is split into tiles that run in different
        tasks.
        """

        def count_tiles(postings: DataFrame, alias: str) -> DataFrame:
            return postings.groupBy("shingle").agg(
                ceil(F.count("*") / TILE_SETS).alias(alias)
            )

        grid = self.scratch.store(
            count_tiles(probes, "rows").join(count_tiles(members, "columns"), "shingle")
        )

        def assign_tiles(
            postings: DataFrame, alias: str, salt_col: str, replicate_col: str
        ) -> DataFrame:
            return postings.join(grid, "shingle").select(
                "shingle",
                struct("set", "group").alias(alias),
                pmod(xxhash64("set.id"), col(salt_col)).alias(salt_col),
                explode(sequence(lit(0), col(replicate_col) - 1)).alias(replicate_col),
            )

        joined_df = assign_tiles(probes, "probe", "rows", "columns").join(
            assign_tiles(members, "member", "columns", "rows"),
            ["shingle", "rows", "columns"],
        )
        probe = col("probe.set")
        member = col("member.set")
        in_different_groups = col("probe.group") != col("member.group")
        filtered_df = joined_df.filter(
            in_different_groups & self._may_link(probe, member)
        )
        return filtered_df.select(*_ordered_pair(probe, member)).distinct()

    def _may_link(self, one: Column, other: Column) -> Column:
        """Check whether two sets can reach the threshold if this is their first common shingle."""
        numerator, denominator = self.threshold.as_integer_ratio()
        sizes = one["size"], other["size"]
        total_size = sizes[0] + sizes[1]
        passes_length_filter = (
            least(*sizes) * denominator >= greatest(*sizes) * numerator
        )
        positional_bound = least(
            *(side["size"] - side["position"] for side in (one, other))
        )
        parity_fields = (f"parity{i}" for i in range(PARITY_WORDS))
        hamming_distance = sum(
            bit_count(one[name].bitwiseXOR(other[name])) for name in parity_fields
        )
        twice_max_overlap = least(2 * positional_bound, total_size - hamming_distance)
        return passes_length_filter & (
            twice_max_overlap * (numerator + denominator) >= 2 * numerator * total_size
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Compute the exact ``similarity`` of each pair, or null if it is below the threshold."""
        for side in ("left", "right"):
            set_struct = struct("size", "prefix", "shared").alias(side)
            sets = self.distinct.select(col("doc_id").alias(f"{side}_id"), set_struct)
            pairs = pairs.join(sets, f"{side}_id")
        threshold = self.threshold

        def score_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                set_pairs = zip(
                    _ShingleSet.unpack(batch["left"]),
                    _ShingleSet.unpack(batch["right"]),
                )
                similarities = pa.array(
                    [left.similarity(right, threshold) for left, right in set_pairs],
                    "f8",
                )
                yield batch.select(["left_id", "right_id"]).append_column(
                    "similarity", similarities
                )

        return pairs.mapInArrow(score_pairs, VERDICTS)


def _ordered_pair(one: Column, other: Column) -> tuple[Column, Column]:
    ids = one["id"], other["id"]
    return least(*ids).alias("left_id"), greatest(*ids).alias("right_id")


def _matched_pairs(scored_pairs: DataFrame) -> DataFrame:
    return scored_pairs.dropna().drop("similarity")


def _unverified_pairs(pairs: DataFrame, scored_pairs: DataFrame) -> DataFrame:
    return pairs.join(scored_pairs, ["left_id", "right_id"], "left_anti")


def _has_too_many_pairs(unconnected: DataFrame) -> bool:
    pair_counts = unconnected.groupBy("shingle").agg(F.sum("n_members").alias("pairs"))
    return not pair_counts.filter(col("pairs") > CROWDED_PAIRS).isEmpty()


@dataclass
class _ShingleSet:
    """A shingle set, stored as its size and the shingles that also occur in other documents.

    The first ``prefix`` entries of ``shared`` form its prefix.
    """

    size: int
    prefix: int
    shared: np.ndarray

    @classmethod
    def unpack(cls, column: pa.StructArray) -> Iterator[_ShingleSet]:
        sizes, prefixes, shared = column.flatten()
        values = shared.values.to_numpy()
        offsets = shared.offsets.to_pylist()
        for size, prefix, start, end in zip(
            sizes.tolist(), prefixes.tolist(), offsets, offsets[1:]
        ):
            yield cls(size, prefix, values[start:end])

    def similarity(self, other: _ShingleSet, threshold: Fraction) -> float | None:
        total_size = self.size + other.size
        min_overlap = total_size * threshold / (1 + threshold)
        pivot = min(self.shared[self.prefix - 1], other.shared[other.prefix - 1])
        prefixes, suffixes = zip(self._cut_after(pivot), other._cut_after(pivot))
        overlap = _intersection_size(*prefixes)
        if overlap + suffix_overlap_bound(*suffixes) < min_overlap:
            return None
        overlap += _intersection_size(*suffixes)
        return overlap / (total_size - overlap) if overlap >= min_overlap else None

    def _cut_after(self, shingle: int) -> tuple[np.ndarray, np.ndarray]:
        split_index = self.shared.searchsorted(shingle, "right")
        return self.shared[:split_index], self.shared[split_index:]


def _intersection_size(one: np.ndarray, other: np.ndarray) -> int:
    return len(np.intersect1d(one, other, assume_unique=True))


def suffix_overlap_bound(one: np.ndarray, other: np.ndarray) -> int:
    """Return an upper bound on the intersection size of two sorted arrays.

    Both are split at the same pivots, and each pair of segments can share at most as many elements
    as the shorter one has.
    """
    pivots = one[:: len(one) // SUFFIX_PARTS + 1]
    segment_sizes = (
        np.diff(side.searchsorted(pivots), append=len(side)) for side in (one, other)
    )
    return int(np.minimum(*segment_sizes).sum())


@dataclass
class _ShingleSetBuilder:
    """Converts blocks of texts into shingle sets sorted by ascending document frequency."""

    words: int
    threshold: Fraction
    shards: int

    def _shingles(
        self, documents: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block's distinct shingle hashes and the (row, shingle) index pairs."""
        texts = TextBatch(pc.ascii_lower(documents["text"]))
        words = texts.words()
        row_ids, positions = ragged_indices(words.counts)
        words_remaining = words.counts[row_ids] - positions
        hashes = window_hashes(
            texts.hashes(words.starts, words.ends), words_remaining, self.words
        )
        is_shingle_start = (words_remaining >= self.words) | (positions == 0)
        unique_hashes, shingle_ids = distinct(hashes[is_shingle_start])
        packed_pairs = counted(row_ids[is_shingle_start] << 32 | shingle_ids)[0]
        return unique_hashes, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF

    def send_shingles(self, block: int, documents: pa.Table) -> pa.Table:
        hashes, _, shingle_ids = self._shingles(documents)
        # 32 bits suffice: a collision only inflates a shingle's frequency, and any order is valid.
        doc_counts = build_records(TALLY, hashes, np.bincount(shingle_ids))
        return send(block, assign_shards(hashes, self.shards), doc_counts)

    def count(self, shard: int, requests: pa.Table) -> pa.Table:
        blocks, doc_counts = receive_records(requests, TALLY)
        shingle_ids = distinct(doc_counts["fingerprint"])[1]
        bands = np.minimum(
            2 * np.log2(totals(shingle_ids, doc_counts["documents"])), 2**BAND_BITS - 1
        )
        return send(shard, blocks, bands.astype(BAND)[shingle_ids])

    def order(self, block: int, documents: pa.Table, responses: pa.Table) -> pa.Table:
        """Build one row per document with its sorted shingle set.

        Shingles unique to the document sort first and are counted but not stored.
        """
        hashes, row_ids, shingle_ids = self._shingles(documents)
        bands = receive_responses(responses, BAND, assign_shards(hashes, self.shards))[
            shingle_ids
        ]
        hashes, num_rows = hashes[shingle_ids], len(documents)
        sizes = np.bincount(row_ids, minlength=num_rows)
        digest = [
            segment_sums(h, sizes_to_offsets(sizes), np.uint64)
            for h in (hashes, mix64(hashes))
        ]

        numerator, denominator = self.threshold.as_integer_ratio()
        prefix_lengths = np.minimum(
            sizes * (denominator - numerator) // denominator + 1, sizes
        )
        prefix_lengths = np.maximum(
            prefix_lengths - np.bincount(row_ids[bands == 0], minlength=num_rows), 0
        )
        keep_mask = (bands > 0) & (prefix_lengths[row_ids] > 0)
        row_ids, hashes = row_ids[keep_mask], hashes[keep_mask]
        sort_keys = bands[keep_mask].astype(np.uint64) << HASH_BITS | hashes >> (
            64 - HASH_BITS
        )
        shared = sort_keys[np.lexsort((sort_keys, row_ids))].view(np.int64)

        # Each shingle flips one bit, so the Hamming distance between two parity bitmaps is a lower
        # bound on the number of shingles in which the sets differ.
        parity = np.zeros(num_rows * PARITY_WORDS, np.uint64)
        parity_indices = row_ids * PARITY_WORDS + ((hashes >> 6) % PARITY_WORDS).astype(
            np.int64
        )
        np.bitwise_xor.at(parity, parity_indices, np.uint64(1) << (hashes & 63))
        to_list_array = pa.ListArray.from_arrays
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "size": sizes,
                "digest": pa.StructArray.from_arrays(
                    np.array(digest).view("i8"), ["low", "high"]
                ),
                "shared": to_list_array(
                    sizes_to_offsets(np.bincount(row_ids, minlength=num_rows)), shared
                ),
                "prefix": prefix_lengths.astype(np.int32),
                "parity": to_list_array(
                    np.arange(num_rows + 1) * PARITY_WORDS, parity.view(np.int64)
                ),
            }
        )
