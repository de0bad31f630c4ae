"""Strict JSON decoding."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    transform,
    when,
)

from tapeline.functions.columns import ColumnOrName, as_column

DECIMAL_NUMBER = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# Randomized so that a payload cannot collide with or spoof the sentinel.
SENTINEL_FIELD = f"seal_{uuid.uuid4().hex[:12]}"


def parse_object(text: ColumnOrName, fields: str) -> Column:
    """Parse exactly one JSON object into a struct of ``fields`` (DDL), or return null.

    A type mismatch nulls only the affected field. Plain ``from_json`` ignores trailing text and
    returns the same result for ``{}`` as for malformed input, so the text is wrapped in an array
    and followed by a sentinel. The sentinel is the second element only if the text is exactly one
    complete value.
    """
    wrapped = concat(
        lit(f'{{"{SENTINEL_FIELD}":['),
        as_column(text),
        lit(f',{{"{SENTINEL_FIELD}":true}}]}}'),
    )
    schema = f"{SENTINEL_FIELD} array<struct<{fields}, {SENTINEL_FIELD} boolean>>"
    entries = from_json(wrapped, schema, {"allowSingleQuotes": "false"})[SENTINEL_FIELD]

    def unwrap_if_valid(parsed: Column) -> Column:
        return when(
            get(parsed, 1)[SENTINEL_FIELD], get(parsed, 0).dropFields(SENTINEL_FIELD)
        )

    # Bind the entries to a lambda variable so they can be referenced twice but parsed only once.
    return transform(array(entries), unwrap_if_valid)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a single-row generator, for use in ``select`` or ``withColumn``.

    Predicate pushdown inlines an ordinary expression into every filter that references it, which
    would reparse a document for each field tested. Spark does not push filters through a generator.
    """
    return explode(array(value))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, or return null. Unlike a cast, this rejects ``1f``."""
    text = as_column(text)
    return when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
