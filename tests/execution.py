"""Helpers for inspecting the executed physical plan of a DataFrame."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final adaptive plan, with per-stage statistics."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue().partition("== Initial Plan ==")[0]


def get_shuffle_row_counts(plan: str) -> list[float]:
    """Return the row count of each shuffle in a ``get_executed_plan`` result, to three significant digits."""
    return [
        float(count)
        for count in re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan)
    ]
