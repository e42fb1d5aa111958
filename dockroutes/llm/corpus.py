"""Corpus table reader and column expressions shared by the operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockroutes.sources.tables import get_table_path

ROW_KEY = ("doc_id", "text_hash")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``conversations`` or ``benchmark`` from a data directory."""
    return spark.read.parquet(get_table_path(data_dir, table))


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often it is referenced."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct into columns without later filters or projections re-evaluating it."""
    return F.inline(F.array(struct_col))


def columns_by_name(df: DataFrame) -> dict[str, Column]:
    """Map names to column references that handle dots and stay unambiguous after a join."""
    return {name: df[f"`{name.replace('`', '``')}`"] for name in df.columns}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text``. The hash disambiguates duplicate ids."""
    text = or_empty("text")
    return docs.select(
        F.col("doc_id").cast("long"),
        F.hash(text).alias("text_hash"),
        text.alias("text"),
    )


def row_key(docs: DataFrame) -> Column:
    """Return the row key used by :func:`select_keyed_texts` as a struct, for null-safe joins."""
    text_hash = F.hash(or_empty(docs["text"]))
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join documents to their findings on the null-safe key (``doc_id``, ``text_hash``)."""
    findings_key = F.struct(*(findings[name] for name in ROW_KEY))
    return docs.join(findings, row_key(docs) == findings_key, how)


def bucket_count(spark: SparkSession, num_items: int, bucket_size: int) -> int:
    """Return the bucket count for a target bucket size, with at least one per shuffle partition."""
    return max(
        -(-num_items // bucket_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
