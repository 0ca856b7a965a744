"""Synthetic texts and table helpers for the corpus tests."""

import random
import re
from collections.abc import Sequence

import pyarrow.parquet as pq
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.tables import create_dataframe

# Fragments that tokenizers treat specially, alone or in combination.
FRAGMENTS = [
    *[" ", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "\N{EM SPACE}", "\0"],
    *["'", "ll", "re", "s", "a", "The", "ing", "é", "à", "中", "😀", "1", "23"],
    *[".", ",", "...", "!", "-", "----", "<|", "<|endoftext|>", "<s>", "▁"],
]
edge_case_texts = strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=16).map(
    "".join
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Twice the SAME text, É and é apart.",
    "Twice the SAME text, É and é apart.",
    "a\xa0b \0 😀 <|endoftext|> we'll\n\n  go",
    "x" * 20_000,
    "long text " * 20_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random pseudo-words, with a stop word at every third position."""
    syllables = ["ka", "lo", "mi", "ne", "pu", "ra", "so", "ti", "vu", "ze"]
    return [
        "the" if n % 3 == 0 else "".join(rng.choices(syllables, k=3))
        for n in range(count)
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_dataframe(spark, "doc_id long, text string", list(rows))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add placeholder columns whose names collide with those used by the operator under test."""
    return df.withColumns({name: lit("other") for name in names})


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
