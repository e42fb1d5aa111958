"""Detect benchmark contamination in training documents.

Spark builds a BM25 index of the benchmark items, and every passage of every document is run as a
query against it (see :mod:`dockroutes.llm.wand`). Items that reach the score threshold are verified
by n-gram overlap with their question and answer. The corpus is only scanned, once per index shard,
and each shard is small enough to broadcast.

Items have ``item_id``, ``question`` and ``answer``. Case and punctuation are ignored, a null
question or answer is treated as empty, and items are deduplicated. Items with fewer than four words
are too short to identify a leak and are skipped.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dockroutes.llm import arrays
from dockroutes.llm.corpus import ROW_KEY, join_findings, select_keyed_texts, or_empty
from dockroutes.llm.wand import FULL_SCORE, BlockMaxIndex
from dockroutes.operators.skew import prepare_skew_join_lookup
from dockroutes.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

PARTS = ("question", "answer")
BM25_K1, BM25_B = 1.2, 0.75
# Items are indexed as entries of at most ENTRY_WORDS words. Passages overlap by the same amount, so
# a copied entry is always fully contained in one passage.
ENTRY_WORDS = 32
PASSAGE_STEP = 64
GRAM_WORDS = 4
TELLING_WORDS = 8
WORDS_PER_SHARD = 1_000_000

SEPARATORS = bytes([*range(0x21), 0x7F]) + string.punctuation.encode()
OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]"
LEAKS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int32(),
        "item": pa.int64(),
        "bm25_score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying a benchmark item as leaked.

    A passage must score at least ``min_score`` times an entry's BM25 score against itself. A
    question or answer then matches if shared 4-grams cover at least ``min_overlap`` of it. The
    matching parts must cover at least eight words in total, or else the entire item, so a short
    answer such as "yes" is not a leak on its own.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5

    def __post_init__(self) -> None:
        if not (0 < self.min_score <= 1 and 0 < self.min_overlap <= 1):
            raise ValueError("The least score and the least overlap must lie in (0, 1]")

    def overlaps(
        self, parts: Sequence[list[int]], passage: list[int]
    ) -> list[float | None] | None:
        """Return the question and answer overlap ratios, or None if the passage is not a leak."""
        counts = [_count_covered_words(part, passage) for part in parts]
        ratios = [
            count / len(part) if part else None for count, part in zip(counts, parts)
        ]
        num_matched = sum(
            n for n, part in zip(counts, parts) if n >= self.min_overlap * len(part)
        )
        return (
            ratios if num_matched >= min(TELLING_WORDS, sum(map(len, parts))) else None
        )


def _count_covered_words(part: list[int], passage: list[int]) -> int:
    width = min(GRAM_WORDS, len(part))

    def iter_ngrams(words: list[int]) -> Iterator[tuple]:
        return zip(*(words[offset:] for offset in range(width)))

    shared = set(iter_ngrams(part)).intersection(iter_ngrams(passage))
    starts = (
        [i for i, ngram in enumerate(iter_ngrams(part)) if ngram in shared]
        if shared
        else ()
    )
    return len({start + offset for start in starts for offset in range(width)})


def items_from_texts(benchmark: DataFrame) -> DataFrame:
    """Build items from ``item_id`` and ``text`` columns, using the last sentence as the answer."""
    text = or_empty("text")
    leading_sentences = F.regexp_extract(text, r"(?s)^(.*[.?!]\s)\s*\S", 1)
    question = F.when(leading_sentences == "", text).otherwise(leading_sentences)
    answer = F.substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.utf8_lower(pc.replace_substring_regex(texts, OTHER_SEPARATORS, " "))
    hashes, bounds = arrays.hash_words(normalized, SEPARATORS)
    return hashes.view(np.int64), bounds


def _tokenize_texts(texts: pa.Array) -> pa.Array:
    return arrays.list_array(*_words(texts))


def _split_into_entries(words: Column) -> Column:
    """Split a word array into evenly sized entries of at most ``ENTRY_WORDS`` words."""
    num_entries = F.ceil(F.size(words) / ENTRY_WORDS)

    def slice_entry(index: Column) -> Column:
        start, end = (
            (F.size(words) * n / num_entries).cast("int") for n in (index, index + 1)
        )
        return F.slice(words, start + 1, end - start)

    return F.transform(F.sequence(F.lit(0), num_entries - 1), slice_entry)


def _build_postings(items: DataFrame) -> DataFrame:
    """Compute ``terms`` and BM25 ``impacts``, normalized by their sum, per ``item`` and ``entry``.

    A question or answer with at least ``TELLING_WORDS`` words is indexed on its own. If neither is
    long enough, the two are concatenated and indexed together.
    """
    parts = F.filter(
        F.array("question", "answer"), lambda part: F.size(part) >= TELLING_WORDS
    )
    parts = F.when(F.size(parts) > 0, parts).otherwise(
        F.array(F.concat("question", "answer"))
    )
    exploded = F.posexplode(F.flatten(F.transform(parts, _split_into_entries))).alias(
        "entry", "words"
    )
    entries, metrics = materialize_with_metrics(
        items.select("item", exploded),
        count=F.count("*"),
        mean_length=F.avg(F.size("words")),
    )
    terms = entries.select(
        "item",
        "entry",
        F.size("words").alias("length"),
        F.explode("words").alias("term"),
    )
    term_freqs = terms.groupBy("item", "entry", "length", "term").agg(
        F.count("*").alias("tf")
    )
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("df"))

    term_freq, doc_freq = F.col("tf"), F.col("df")
    idf = F.log1p((metrics["count"] - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * F.col("length") / (metrics["mean_length"] or 1)
    )
    impact = idf * term_freq * (BM25_K1 + 1) / (term_freq + length_norm)
    postings = (
        term_freqs.join(prepare_skew_join_lookup(doc_freqs), "term")
        .groupBy("item", "entry")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("term", impact.alias("impact")))
            ).alias("all")
        )
        .withColumn(
            "total", F.aggregate("all.impact", F.lit(0.0), lambda acc, x: acc + x)
        )
    )
    normalized = F.transform(
        "all.impact", lambda x: F.ceil(x / F.col("total") * FULL_SCORE)
    )
    return postings.select(
        "item", "entry", F.col("all.term").alias("terms"), normalized.alias("impacts")
    )


class _Scanner:
    """Searches texts for the benchmark items in one index shard."""

    def __init__(
        self, tables: tuple, entry_to_item: np.ndarray, items: pa.Table, rule: LeakRule
    ) -> None:
        self.index = BlockMaxIndex(*tables)
        self.item_of = entry_to_item
        self.rule = rule
        self.vocabulary = pd.Index(self.index.terms)
        self.item_keys = items["item"].to_numpy()
        self.parts = [arrays.list_values(items[name]) for name in PARTS]

    def _hits(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        """Return ``(row, item, start word, end word, max score)`` per run of matching passages."""
        lengths = np.diff(bounds)
        # Skip one passage id after each text so that a run of passages never spans two texts.
        passage_offsets = arrays.lengths_to_offsets(lengths // PASSAGE_STEP + 2)
        terms = self.vocabulary.get_indexer(words)
        term_positions = np.flatnonzero(terms >= 0)
        row = arrays.segment_ids(lengths)[term_positions]
        passage_index, word_offset = np.divmod(
            term_positions - bounds[row], PASSAGE_STEP
        )
        passage = passage_offsets[row] + passage_index
        terms = terms[term_positions]
        in_overlap = (passage_index > 0) & (word_offset < ENTRY_WORDS)
        passage, entry, score = self.index.search(
            np.concatenate([passage, passage[in_overlap] - 1]),
            np.concatenate([terms, terms[in_overlap]]),
            round(self.rule.min_score * FULL_SCORE),
        ).T

        order = np.lexsort((passage, self.item_of[entry]))
        item = self.item_of[entry][order]
        passage = passage[order]
        run_starts = np.flatnonzero(
            arrays.run_start_mask(item) | (np.diff(passage, prepend=0) > 1)
        )
        row = np.searchsorted(passage_offsets, passage[run_starts], "right") - 1
        first_start = (passage[run_starts] - passage_offsets[row]) * PASSAGE_STEP
        last_start = (
            np.maximum.reduceat(passage, run_starts) - passage_offsets[row]
        ) * PASSAGE_STEP
        max_score = np.minimum(
            np.maximum.reduceat(score[order], run_starts) / FULL_SCORE, 1
        )
        columns = (
            row,
            item[run_starts],
            first_start,
            last_start + PASSAGE_STEP + ENTRY_WORDS,
            max_score,
        )
        return zip(*(column.tolist() for column in columns))

    def leaks(self, rows: pa.RecordBatch) -> Iterator[dict]:
        """Yield the BM25 hits in ``rows`` that pass the overlap check."""
        words, bounds = _words(rows["text"])
        for row, item, start, end, score in self._hits(words, bounds):
            parts = [
                values[offsets[item] : offsets[item + 1]].tolist()
                for values, offsets in self.parts
            ]
            margin = sum(map(len, parts))
            doc_words = words[bounds[row] : bounds[row + 1]]
            context = doc_words[max(start - margin, 0) : end + margin].tolist()
            if ratios := self.rule.overlaps(parts, context):
                key = (rows[name][row].as_py() for name in ROW_KEY)
                yield dict(
                    zip(LEAKS.names, (*key, self.item_keys[item], score, *ratios))
                )


def _scan_index_shard(
    texts: DataFrame, items: DataFrame, postings: DataFrame, rule: LeakRule
) -> DataFrame:
    """Broadcast one index shard, scan all texts against it and materialize the leaks."""
    item_table = items.select("item", "question", "answer").toArrow().sort_by("item")
    entries = postings.toArrow().sort_by(
        [("item", "ascending"), ("entry", "ascending")]
    )
    (terms, bounds), (impacts, _) = map(
        arrays.list_values, (entries["terms"], entries["impacts"])
    )
    index = BlockMaxIndex.of(terms, arrays.segment_ids(np.diff(bounds)), impacts)
    entry_to_item = np.searchsorted(
        item_table["item"].to_numpy(), entries["item"].to_numpy()
    )
    shard_broadcast = texts.sparkSession.sparkContext.broadcast(
        (tuple(index), entry_to_item, item_table)
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(*shard_broadcast.value, rule)
        for batch in arrays.split_batches(batches):
            yield pa.RecordBatch.from_pylist(list(scanner.leaks(batch)), LEAKS)

    leaks = materialize(texts.mapInArrow(scan_batches, from_arrow_schema(LEAKS)))
    shard_broadcast.unpersist()
    return leaks


def _compute_leaks(docs: DataFrame, items: DataFrame, rule: LeakRule) -> DataFrame:
    tokenize_udf = F.arrow_udf(_tokenize_texts, "array<bigint>")
    parts = [
        tokenize_udf(F.make_valid_utf8(or_empty(name))).alias(name) for name in PARTS
    ]
    num_words = F.size("question") + F.size("answer")
    item_key = F.xxhash64("item_id", "question", F.size("question"), "answer")
    items, metrics = materialize_with_metrics(
        items.select("item_id", *parts).distinct().withColumn("item", item_key),
        words=F.sum(num_words),
    )
    postings = materialize(_build_postings(items.where(num_words >= GRAM_WORDS)))
    texts = select_keyed_texts(docs).withColumn("text", F.make_valid_utf8("text"))

    num_shards = (metrics["words"] or 0) // WORDS_PER_SHARD + 1
    shard_filters = (
        F.pmod("item", F.lit(num_shards)) == shard for shard in range(num_shards)
    )
    shard_leaks = (
        _scan_index_shard(texts, items.where(cond), postings.where(cond), rule)
        for cond in shard_filters
    )
    total_overlap = F.zeroifnull("question_overlap") + F.zeroifnull("answer_overlap")
    best_match = F.max(
        F.struct(total_overlap.alias("overlaps"), *LEAKS.names[-3:])
    ).dropFields("overlaps")
    return (
        reduce(DataFrame.unionByName, shard_leaks)
        .groupBy(*ROW_KEY, "item")
        .agg(best_match.alias("best"))
        .join(items.select("item", "item_id"), "item")
        .select(*ROW_KEY, "item_id", "best.*")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document and leaked item, keeping the match with the highest overlap.

    The columns are ``doc_id``, ``text_hash``, ``item_id``, ``bm25_score``, ``question_overlap`` and
    ``answer_overlap``. The last three are in [0, 1]; an empty question or answer has null overlap.
    """
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _compute_leaks(docs, items, rule)
    )


def flag_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and a sorted array of its ``leaks``."""
    leaks = find_leaks(docs, items, rule)
    details = F.struct(*(name for name in leaks.columns if name not in ROW_KEY))
    leaks_by_doc = leaks.groupBy(F.struct(*ROW_KEY).alias("key")).agg(
        F.sort_array(F.collect_list(details)).alias("leaks")
    )
    doc_keys = select_keyed_texts(docs).select(F.struct(*ROW_KEY).alias("key"))
    return doc_keys.join(prepare_skew_join_lookup(leaks_by_doc), "key", "left").select(
        "key.doc_id",
        F.isnotnull("leaks").alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated_docs(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents that leak a benchmark item. Rows with a null ``doc_id`` are checked too."""
    return join_findings(docs, find_leaks(docs, items, rule), "left_anti")
