"""Shuffling one record per word or phrase of a corpus without one row for each.

The corpus is stored in *blocks* of a few megabytes. A block reduces its keys to distinct ones and
sends them to the *shards* that own them, packed into one row, a *parcel*, per shard. A shard
answers record for record, so the keys do not travel back. However frequent a key is, a shard gets
it once per block at most, and the number of shards grows with the corpus.

With very many shards, a block would have hardly a record for each. It then packs a parcel per
*lane* of shards, and relays that each hear from many blocks repack those by shard. Two such hops
keep parcels at a hundred records for a hundred terabytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tapeline.llm.arrays import sizes_to_offsets, run_start_mask
from tapeline.llm.scratch import ScratchStore
from tapeline.llm.texts import iter_chunk_slices

# ``addresses`` has each record's receiver on the way to a relay, and its sender on the way from it.
PARCELS = "sender long, receiver long, size long, width long, payload binary, addresses binary"
BLOCK_BYTES = 4 * 2**20
MIN_COMPRESSED_RECORDS = 16
MAX_DIRECT_RECEIVERS = 2**15
LANES = 4093


@dataclass
class DocumentBlocks:
    """Stored documents as ``count`` compressed Arrow batches, and the bytes of all their texts."""

    table: DataFrame
    count: int
    text_bytes: int

    @classmethod
    def store(
        cls, docs: DataFrame, scratch: ScratchStore, block_bytes: int = BLOCK_BYTES
    ) -> DocumentBlocks:
        """Pack whole documents where they lie, without a shuffle."""

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = (
                rows[part]
                for rows in batches
                for part in iter_chunk_slices(rows["text"], block_bytes)
            )
            for block, rows in enumerate(parts, TaskContext.get().partitionId() << 32):
                sink = pa.BufferOutputStream()
                options = pa.ipc.IpcWriteOptions(compression="zstd")
                with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
                    stream.write_batch(rows)
                columns = [
                    [block],
                    [rows["text"].nbytes],
                    [sink.getvalue().to_pybytes()],
                ]
                yield pa.record_batch(columns, ["block", "text_bytes", "documents"])

        packed = docs.mapInArrow(pack, "block long, text_bytes long, documents binary")
        table = scratch.store(packed)
        count, text_bytes = table.agg(F.count("*"), F.sum("text_bytes")).first()
        return cls(table, count, text_bytes or 0)

    @property
    def is_relayed(self) -> bool:
        """Whether there are too many blocks and shards for each to send to each."""
        return 2 * self.count > MAX_DIRECT_RECEIVERS

    def shards(self, text_bytes_per_shard: int) -> int:
        """How many shards it takes for each to serve about so much text."""
        wanted = self.text_bytes // text_bytes_per_shard + 1
        return wanted if self.is_relayed else min(wanted, MAX_DIRECT_RECEIVERS)

    def route(self, parcels: DataFrame) -> DataFrame:
        """Parcels as ``send`` made them, addressed to their final receivers."""
        if not self.is_relayed:
            return parcels
        lane = pmod("receiver", lit(LANES))
        district = pmod(xxhash64("sender"), lit(self.count // LANES + 1))
        return parcels.groupBy(lane, district).applyInArrow(_relay_messages, PARCELS)

    def exchange(
        self, parcels: DataFrame, serve: Callable[[int, pa.Table], pa.Table]
    ) -> DataFrame:
        """Bring questions to their shards, and route what ``serve(shard, parcels)`` answers."""
        return self.route(process_shards(self.route(parcels), serve))

    def ask(self, questions: Callable[[int, pa.Table], pa.Table]) -> DataFrame:
        """The parcels that ``questions(block, documents)`` sends for each block."""

        def each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                for block, packed in zip(rows["block"], rows["documents"]):
                    yield from questions(
                        block.as_py(), _deserialize_documents(packed)
                    ).to_batches()

        return self.table.mapInArrow(each_block, PARCELS)

    def resume(
        self,
        parcels: DataFrame,
        step: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: StructType | str = PARCELS,
    ) -> DataFrame:
        """The rows that ``step(block, documents, parcels)`` makes of each block and its mail."""

        def each_block(key, stored, mail):
            return step(
                key[0].as_py(), _deserialize_documents(stored["documents"][0]), mail
            )

        together = self.table.groupBy("block").cogroup(parcels.groupBy("receiver"))
        return together.applyInArrow(each_block, schema)


def _deserialize_documents(packed: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(packed.as_buffer()).read_all()


def process_shards(
    parcels: DataFrame,
    serve: Callable[[int, pa.Table], pa.Table],
    schema: str = PARCELS,
) -> DataFrame:
    """The rows that ``serve(shard, parcels)`` makes of each shard's mail."""
    by_shard = parcels.groupBy("receiver")
    return by_shard.applyInArrow(lambda key, mail: serve(key[0].as_py(), mail), schema)


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard that owns each hash. Only the upper half of the hash decides."""
    return ((hashes >> 32) * np.uint64(shards) >> 32).astype(np.min_scalar_type(shards))


def build_records(layout: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Records of a structured type, from a column or constant for each of its fields."""
    records = np.empty(len(columns[0]), layout)
    for name, column in zip(layout.names, columns, strict=True):
        records[name] = column
    return records


def send(sender: int, receivers: np.ndarray, records: np.ndarray) -> pa.Table:
    """Pack the records into a parcel for each of their receivers, or else for each lane."""
    receivers, rows = _sort_by_key(receivers, _as_bytes(records))
    if np.count_nonzero(run_start_mask(receivers)) <= MAX_DIRECT_RECEIVERS:
        return _pack_messages(sender, receivers, rows)
    receivers = receivers.astype(np.int64)
    return _pack_messages(sender, *_sort_by_key(receivers % LANES, rows, receivers))


def receive_records(
    parcels: pa.Table, layout: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The sender of each record, and the records, in an order that arrival does not affect."""
    senders, rows = _unpack_messages(
        parcels.sort_by("sender"), layout.itemsize, "sender"
    )
    if parcels["addresses"].null_count < len(parcels):
        senders, rows = _sort_by_key(senders, rows)
    return senders, rows.ravel().view(layout)


def receive_responses(
    parcels: pa.Table, layout: np.dtype, receivers: np.ndarray
) -> np.ndarray:
    """The answers to records that were sent to ``receivers``, in the order of those records."""
    result = np.empty(len(receivers), layout)
    result[np.argsort(receivers, kind="stable")] = receive_records(parcels, layout)[1]
    return result


def _relay_messages(parcels: pa.Table) -> pa.Table:
    receivers, rows = _unpack_messages(parcels, parcels["width"][0].as_py(), "receiver")
    senders = np.repeat(parcels["sender"].to_numpy(), parcels["size"].to_numpy())
    return _pack_messages(0, *_sort_by_key(receivers, rows, senders))


def _sort_by_key(keys: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(keys, kind="stable")
    return [array.take(order, axis=0) for array in (keys, *others)]


def _as_bytes(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(-1, records.itemsize)


def _pack_messages(
    sender: int,
    receivers: np.ndarray,
    rows: np.ndarray,
    addresses: np.ndarray | None = None,
) -> pa.Table:
    starts = np.flatnonzero(run_start_mask(receivers))
    sizes = np.diff(starts, append=len(rows))

    def encoded(matrix: np.ndarray) -> pa.Array:
        used = _nonzero_column_mask(matrix)
        parts = zip(starts, starts + sizes)
        return pa.array(
            [_encode_payload(matrix[start:end], used) for start, end in parts],
            pa.binary(),
        )

    unaddressed = pa.nulls(len(starts), pa.binary())
    return pa.table(
        {
            "sender": np.full(len(starts), sender, np.int64),
            "receiver": receivers[starts].astype(np.int64),
            "size": sizes,
            "width": np.full(len(starts), rows.shape[1]),
            "payload": encoded(rows),
            "addresses": (
                unaddressed if addresses is None else encoded(_as_bytes(addresses))
            ),
        }
    )


def _unpack_messages(
    parcels: pa.Table, width: int, default: str
) -> tuple[np.ndarray, np.ndarray]:
    """Each record's address, which without its own is the parcel's ``default``, and its bytes."""
    sizes = parcels["size"].to_numpy()
    addresses = np.repeat(parcels[default].to_numpy(), sizes)
    rows = np.empty((len(addresses), width), np.uint8)
    address_bytes = _as_bytes(addresses)
    contents = (parcels[name].to_pylist() for name in ("payload", "addresses"))
    for (start, end), payload, own in zip(pairwise(sizes_to_offsets(sizes)), *contents):
        _decode_payload(payload, into=rows[start:end])
        if own is not None:
            _decode_payload(own, into=address_bytes[start:end])
    return addresses, rows


def _nonzero_column_mask(rows: np.ndarray) -> np.ndarray:
    """Which columns of bytes are not all zero. Folding halves is faster than a plain reduction."""
    while len(rows) > 1:
        half = (len(rows) + 1) // 2
        rows = rows[:half] | rows[-half:]
    return rows.any(axis=0)


def _encode_payload(rows: np.ndarray, used: np.ndarray) -> bytes:
    if len(rows) < MIN_COMPRESSED_RECORDS:
        return rows.tobytes()
    # The same byte of neighbouring records is alike, so columns of bytes compress well.
    return used.tobytes() + pa.compress(rows.T[used].ravel(), "zstd", asbytes=True)


def _decode_payload(payload: bytes, into: np.ndarray) -> None:
    size, width = into.shape
    into.fill(0)
    if size < MIN_COMPRESSED_RECORDS:
        into[:] = np.frombuffer(payload, np.uint8).reshape(size, width)
    elif (used := np.frombuffer(payload, bool, width)).any():
        columns = pa.decompress(payload[width:], size * np.count_nonzero(used), "zstd")
        into.T[used] = np.frombuffer(columns, np.uint8).reshape(-1, size)
