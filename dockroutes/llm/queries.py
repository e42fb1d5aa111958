"""Predefined queries that run each operator on its full input table in a data directory.

Each ``*_SQL`` constant is the DuckDB equivalent of the query columns that plain SQL can express.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockroutes.llm import (
    bpe,
    chats,
    decontamination,
    jaccard,
    licenses,
    quality,
    repeats,
    sharding,
    site_templates,
    token_counts,
)
from dockroutes.llm.corpus import read


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document mentions or quotes."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


LICENSE_MENTIONS_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward AS two,
        lead(word, 2) OVER onward AS third
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)),
mentions AS (
    SELECT doc_id, place, CASE WHEN two = 'mit license' THEN 'mit'
        WHEN two = 'apache license' THEN 'apache'
        WHEN two = 'general public' AND third = 'license' THEN 'gpl' END AS label
    FROM runs WHERE label IS NOT NULL)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN mentions USING (doc_id) GROUP BY doc_id
"""


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by four-word shingle Jaccard similarity >= 0.85."""
    return jaccard.find_similarity_groups(
        read(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing 50-byte substrings seen in earlier documents."""
    return repeats.compute_span_removals(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.encode(read(spark, data_dir, "documents"), round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding its site template."""
    return site_templates.extract_main_text(read(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_template_subtrees",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 contiguous shards of nearly equal byte size."""
    return sharding.assign_shards(read(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens attributed to each line when its document is encoded as a whole."""
    return token_counts.count_tokens(read(spark, data_dir, "documents"))


def reply_ordered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML, in reply order and with quoted text removed."""
    return chats.format_chats(
        chats.link_replies(read(spark, data_dir, "conversations"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document quality metrics and check them against language and source thresholds."""
    return quality.evaluate_quality(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("far_out", ",").alias("far_out"),
    )


QUALITY_MEASURES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM placed),
repeated AS (
    SELECT doc_id, place FROM windows WHERE len(eight) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) steps(step) GROUP BY 1)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum scores."""
    items = decontamination.items_from_texts(read(spark, data_dir, "benchmark"))
    flagged = decontamination.flag_leaks(read(spark, data_dir, "documents"), items)
    score_columns = ("bm25_score", "question_overlap", "answer_overlap")
    return flagged.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        *(
            F.zeroifnull(F.array_max(f"leaks.{name}")).alias(name)
            for name in score_columns
        ),
    )
