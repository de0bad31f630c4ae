"""Helpers for building small test corpora. All generated text and noise is synthetic."""

from __future__ import annotations

import os
import random
import re
import string
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ka lo mi ten ru vas po dé ni ol gra bu se tor ay".split()
FUNCTION_WORDS = "a of the in to is".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00\x00",
    "É É   語 😀",
    "12 34 !!",
    "a\nb\x0bc\x0cd",
]
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def data_dir(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def table(spark: SparkSession, rows, schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
    """Create a DataFrame from the rows, coalesced to at most two partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a nested column and columns whose names may collide with an operator's internal ones."""
    default_names = (
        "document",
        "salt",
        "block",
        "key",
        "count",
        "found",
        "row",
        "odd name.",
    )
    nested_col = expr("map('seen', array(TIMESTAMP '2025-01-01 00:00:00')) AS history")
    return df.select(
        "*",
        nested_col,
        *(lit("clutter").alias(name) for name in (*default_names, *names)),
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(ASCII_LOWER) if lower else text
    )


def generate_prose(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate pseudo-random sentences. Texts from different seeds share no passages."""
    rng, words = random.Random(seed), []
    for position in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = rng.choice(FUNCTION_WORDS) if rng.random() < 0.3 else word
        words.append(
            word.capitalize()
            if position % 11 == 0
            else word + "." * (position % 11 == 10)
        )
    return " ".join(words)


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    """Replace the word at each given position with ``mark`` followed by that position."""
    words = text.split(" ")
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(words)
    )


def generate_low_quality_text(seed: int) -> str:
    """Generate text corrupted in one of four ways, selected by the seed."""
    words = generate_prose(seed, 120).split()
    return [
        " ".join(f"{word}$$#" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(f"{word.upper()}!!!" for word in words),
        " ".join(words[:3] * 40),
    ][seed % 4]
