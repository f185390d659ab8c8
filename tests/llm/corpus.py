"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = [
    "ta",
    "ri",
    "mo",
    "ke",
    "lu",
    "sa",
    "ne",
    "vo",
    "di",
    "pu",
    "ção",
    "ßen",
    "é",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "\t.\r\n",
    "日本語のテキスト。🙂",
    "a\0b",
    "İ ẞ ǅ",
]
CONFLICTING_COLUMNS = [
    "_found",
    "node",
    "size",
    "version",
    "line",
    "score",
    "spans",
    "count",
    "label",
    "start",
    "host",
    "row",
]
CONFLICTING_COLUMNS += [
    "matches",
    "n_lines",
    "n_removed",
    "n_tokens",
    "kept",
    "groups",
    "n_a",
]


def words(rng: Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(rng: Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def documents(spark: SparkSession, rows, n_partitions: int = 3) -> DataFrame:
    """Build a repartitioned (doc_id, text) DataFrame with extra columns that collide with operator column names."""
    docs_df = make_df(spark, "doc_id long, text string", list(rows)).repartition(
        n_partitions
    )
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=list(columns)
        ).to_pylist()
    ]
