"""Helpers for adding result columns to documents without name collisions with input columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from tapeline.llm.texts import iter_chunk_slices

CHUNK_BYTES = 2**20


def nest_columns(docs: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in a ``document`` struct so they can't collide with ``temp_cols``."""
    aliased_cols = (column.alias(name) for name, column in temp_cols.items())
    return docs.select(struct("*").alias("document"), *aliased_cols)


def unnest_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``document`` struct and append ``result_cols``, replacing same-named columns."""
    input_names = [
        name
        for name in rows.schema["document"].dataType.names
        if name.lower() not in result_cols
    ]
    columns = {
        name: col("document").getField(name) for name in input_names
    } | result_cols
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def uniform(*keys: Column | str, seed: int = 0) -> Column:
    """Hash the keys and seed to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(lit(seed), *keys), 12) + 0.5) / 2.0**52


def cast_to_schema(table: pa.Table, schema: StructType) -> pa.Table:
    """Cast a task's Arrow output to the given Spark schema.

    Spark passes timestamps to tasks in the session time zone, but only accepts UTC back.
    """
    return table.cast(to_arrow_schema(schema))


def with_text_metrics(
    docs: DataFrame,
    metrics_fn: Callable[[pa.Array], Mapping[str, object]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns computed by ``metrics_fn``, calling it on bounded chunks of whole texts."""
    metrics_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(metrics_schema)

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        chunk_results = [pa.array([], arrow_type)]
        for chunk_slice in iter_chunk_slices(texts, chunk_bytes):
            metrics = metrics_fn(texts[chunk_slice])
            columns = [
                pa.array(metrics[field.name], field.type) for field in arrow_type
            ]
            chunk_results.append(
                pa.StructArray.from_arrays(columns, fields=list(arrow_type))
            )
        return pa.concat_arrays(chunk_results)

    # Mark as nondeterministic so filters on a metric aren't pushed down, running the UDF twice.
    metrics_udf = arrow_udf(compute_batch_metrics, metrics_schema).asNondeterministic()
    metrics_df = nest_columns(docs, found=metrics_udf(sanitized_text()))
    return unnest_columns(
        metrics_df, **{name: col("found")[name] for name in metrics_schema.names}
    )
