"""Synthetic test documents and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "kept",
    "size",
    "bucket",
    "words",
    "window",
    "start",
    "end",
    "removed",
    "text_hash",
    "hash",
    "position",
    "block",
    "shard",
    "count",
    "listed_id",
    "grade",
    "component_id",
    "_route",
    "length",
    "piece",
    "odd. name",
)


def random_words(seed: int, n_words: int, vocabulary: int = 100_000) -> list[str]:
    """Generate random words. With a large vocabulary, different seeds share no word sequences."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random insertions, deletions and substitutions."""
    rng, words = random.Random(seed), list(words)
    for edit_index in range(n_edits):
        position = rng.randrange(len(words))
        n_removed, n_added = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[position : position + n_removed] = [f"edit{seed}x{edit_index}"] * n_added
    return words


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters A-Z."""
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


LONG_TEXT = "\n".join(
    " ".join(random_words(line, 40)) for line in range(10_000, 20_000)
)
DUPLICATED_ROW = (
    9008,
    " ".join(random_words(9008, 30)) + "\n" + " ".join(random_words(9009, 30)),
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c\n"),
    (9004, "one"),
    (9005, "Ünï\u00a0cödé ΣΑΣ İ \U0001f600 \x00 \x1c\x85 end\u2028"),
    (9006, None),
    (9007, LONG_TEXT),
    DUPLICATED_ROW,
    DUPLICATED_ROW,
    (-(2**63), "the least id"),
    (2**63 - 1, "the greatest id"),
    (None, "a text without an id"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each conflicting name not already in the DataFrame."""
    missing_names = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.select("*", *[lit(name).alias(name) for name in missing_names])


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows and add all the conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def filter_rows_with_id(rows: list[tuple]) -> list[tuple]:
    """Return the rows with a non-null ID."""
    return [row for row in rows if row[0] is not None]


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert an iterable of rows or a DataFrame to tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
