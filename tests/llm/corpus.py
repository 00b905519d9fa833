"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "id size digest row row_id row_check start end spans words score shard slot key cell place "
    "kept group path turns leaks secrets notices token_ids vector_block rank cutoff order a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12345 !!! ---",
    "Ünï çödé   İSTANBUL ǅ 漢字 🙂🙃 \x00 \x1c\x85",
    "x" * 50_000,
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_from_rows(spark, enumerate(texts))


def make_documents_from_rows(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create documents from (id, text) or (id, text, language), adding conflicting columns."""
    records = [dict(zip(("doc_id", "text", "lang"), row, strict=False)) for row in rows]
    return with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, records))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def random_words(rng: random.Random, length: int, vocab_size: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = f"new{rng.randrange(10**9)}"
    return edited


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}
