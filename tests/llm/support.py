"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needmap.session import create_local_df

SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "ra", "si", "tè", "vo", "zü", "an", "or"]
STOP_WORDS = ["the", "of", "and", "to", "in"]

# Names of the operators' temporary columns (plus one that needs quoting) and of their output columns.
COLLIDING_COLUMNS = [
    "_key",
    "_found",
    "_fields",
    "_score",
    "_place",
    "_gone",
    "_secrets",
    "_salt",
    "version",
    "group",
    "a.b",
]
RESULT_COLUMNS = [
    "score",
    "spans",
    "fingerprint",
    "kept",
    "removed",
    "secrets",
    "ids",
    "decoded",
    "dropped_lines",
]


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ids and texts in three partitions, with colliding columns set to 7 and stale results."""
    df = create_local_df(spark, rows, "doc_id long, text string").coalesce(3)
    return with_stale_results(
        df.select("*", *(F.lit(7).alias(name) for name in COLLIDING_COLUMNS)),
        *RESULT_COLUMNS,
    )


def preserves_other_columns(rows: list[dict]) -> bool:
    return all(row[name] == 7 for row in rows for name in COLLIDING_COLUMNS)


def with_stale_results(docs: DataFrame, *columns: str) -> DataFrame:
    """Add placeholder columns that an operator must overwrite, using a type that no real result has."""
    return docs.withColumns(dict.fromkeys(columns, F.array(F.lit("stale"))))
