"""Packed sort keys for fast aggregation in trade order (event time, then sequence number)."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, shiftleft, shiftright

TIME_BITS = 27
TIE_BITS = 36


class PackedOrder(NamedTuple):
    """Packed sort key. Among rows with equal ``blocks``, ``place`` sorts by (time, tiebreaker)."""

    blocks: list[Column]
    place: Column


def pack_order_key(
    time_col: str = "event_ms", tiebreak_col: str = "seq"
) -> PackedOrder:
    """Pack the low bits of two ordering columns into one long.

    ``min_by`` over a struct forces a sort aggregate over all input rows, whereas a long allows a
    hash aggregate. Also grouping by the high bits keeps the result exact for all values. This
    leaves a few partial rows per group, which the caller merges by (time, tiebreaker). Null times
    go into a separate block.
    """
    low_time = coalesce(col(time_col).bitwiseAND(2**TIME_BITS - 1), lit(0)).cast("long")
    return PackedOrder(
        blocks=[
            shiftright(time_col, TIME_BITS).alias("time_block"),
            shiftright(col(tiebreak_col).cast("long"), TIE_BITS).alias("tie_block"),
        ],
        place=shiftleft(low_time, TIE_BITS).bitwiseOR(
            col(tiebreak_col).bitwiseAND(2**TIE_BITS - 1)
        ),
    )
