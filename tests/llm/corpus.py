"""Helpers for generating small synthetic test corpora."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from riskframe.frames import create_local_df

SYLLABLES = {
    "north": ("sk", "ja", "vin", "tor", "ø", "hel", "ga", "und", "rik", "sta"),
    "south": ("la", "mi", "zo", "que", "ña", "bel", "io", "ra", "do", "ce"),
    "east": ("ко", "ва", "сти", "ль", "про", "ны", "же", "да", "ми", "ру"),
}


def words(rng: Random, n: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(n)
    ]


def random_sentence(rng: Random, n: int, language: str = "north") -> str:
    return " ".join(words(rng, n, language)).capitalize() + "."


def lines(rng: Random, n: int, language: str = "north") -> list[str]:
    return [random_sentence(rng, rng.randint(5, 12), language) for _ in range(n)]


def random_text(rng: Random, n_lines: int, language: str = "north") -> str:
    return "\n".join(lines(rng, n_lines, language))


def apply_random_edits(rng: Random, original: list[str], n_edits: int) -> list[str]:
    edited = list(original)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = f"edit{rng.randrange(40)}"
    return edited


def table(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create an unordered, multi-partition DataFrame of `texts`, with `doc_id` starting at 0."""
    return create_local_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3, "doc_id")


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def lower_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
