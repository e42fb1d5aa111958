"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve the input columns,
including any extra ones, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockroutes.llm import bpe, decontamination, jaccard, quality, repeats
from dockroutes.llm.corpus import expand_struct, read
from dockroutes.storage.scratch import materialize_with_cleanup, release_scratch_tables


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality.drop_low_quality_docs(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Duplicate
    rows are kept once. Rows with no words or no id form their own clusters.
    """
    return jaccard.remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte substring that also occurs in a document with a lower id.

    Recomputes ``n_chars`` if present, and drops rows whose remaining text is null or blank.
    """
    deduped_df = repeats.remove_repeated_spans(docs).select(
        expand_struct(F.struct("*"))
    )
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped_df.filter(F.col("text").rlike(r"\S"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table. Null texts are kept."""
    benchmark_items = decontamination.items_from_texts(read(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated_docs(docs, benchmark_items)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, ``n_tokens`` and the decoded text's SHA-256 per row."""
    return bpe.encode(docs, round_trip=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", drop_junk),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared scratch directory and released
    once the next stage has consumed it.
    """
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        release_scratch_tables(docs)
        docs = result
    return docs
