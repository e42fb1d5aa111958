"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockroutes.schemas import LONG, TEXT, build_schema
from dockroutes.sources.tables import get_table_path
from tests.support import create_arrow_table, assert_same_rows, data_dir, create_df

DOCUMENTS_SCHEMA = build_schema(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash key count spans set_id shingles leader row copy words n_words kept score labels "
    "group digest rank size slot ids parts host template node thread item leaks a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\n",
    "x",
    "é",
    "\0",
    "😀 😀",
    "a b c\x1cd",
    "İ K ß ǅ",
]


def generate_random_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of random words that are almost always unique."""
    return " ".join(
        "".join(rng.choices("abcdefghé", k=rng.randint(3, 8))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = generate_random_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of ``(doc_id, text[, lang, source])`` plus conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    )


def load_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(get_table_path(data_dir(scale), table)).to_pylist()


def get_tokenizer_path(filename: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_documents_sql(
    actual_df: DataFrame, rows: Iterable[dict | tuple], sql: str
) -> None:
    """Assert that ``actual_df`` matches the DuckDB query over ``rows`` on the query's output columns."""
    with duckdb.connect() as conn:
        conn.register("documents", create_arrow_table(DOCUMENTS_SCHEMA, rows))
        expected = conn.sql(sql)
        assert_same_rows(actual_df.select(*expected.columns), expected.fetchall())
