"""Extract the main text of web pages by removing boilerplate that recurs across a host's pages.

The first pass hashes every element subtree, and Spark counts the hashes per host. The second joins
each page to its host's template and removes those subtrees. Pages are parsed twice so that only
hashes are stored between passes. Recurrence cannot detect rotating ads, reader comments or the menu
of a single-page host, so elements that the markup identifies as boilerplate are removed afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockroutes.llm import arrays
from dockroutes.llm.corpus import or_empty
from dockroutes.llm.html_tree import Page, digest
from dockroutes.storage.scratch import materialize, release_scratch_tables

HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
# Sentinel emitted once per page with its subtree hashes, so its count is the host's page count.
WHOLE_PAGE = 0


class RecurrenceThreshold(NamedTuple):
    """The minimum number and fraction of a host's distinct pages that must contain a subtree."""

    pages: int
    share: float

    def holds(self, count: Column, host_page_count: Column) -> Column:
        """Return whether a subtree found on ``count`` pages meets the threshold."""
        return (count >= self.pages) & (count >= self.share * host_page_count)


TEMPLATE_THRESHOLD = RecurrenceThreshold(pages=3, share=0.3)
# Articles quote each other, so a subtree inside one is removed only if it is on nearly all pages.
IN_ARTICLE_THRESHOLD = RecurrenceThreshold(pages=6, share=0.8)


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.nullif(F.lower(F.regexp_extract("url", HOST, 1)), F.lit(""))
    return pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        host.alias("host"),
        F.make_valid_utf8(or_empty("html")).alias("text"),
    )


def _hash_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        content_hashes, subtree_hashes = [], []
        for page in map(Page, batch["text"].to_pylist()):
            content_hashes.append(digest(page.main_text()[0]))
            subtree_hashes.append([WHOLE_PAGE, *page.subtrees()])
        yield pa.record_batch(
            {
                "host": batch["host"],
                "content": content_hashes,
                "subtrees": subtree_hashes,
            }
        )


def detect_site_templates(
    pages: DataFrame,
    template_threshold: RecurrenceThreshold = TEMPLATE_THRESHOLD,
    in_article_threshold: RecurrenceThreshold = IN_ARTICLE_THRESHOLD,
) -> DataFrame:
    """Return the ``template`` and ``fixed`` subtree hashes for each ``host``.

    The ``fixed`` subtrees are removed even inside articles. Pages are deduplicated by content, so
    copies of an article are not mistaken for a template. Each list's length is bounded by the
    host's mean element count per page divided by the minimum page fraction.
    """
    host_pages = (
        _with_host(pages).filter(F.col("host").isNotNull()).select("host", "text")
    )
    counts = materialize(
        host_pages.mapInArrow(
            _hash_pages, "host string, content long, subtrees array<long>"
        )
        .groupBy("host", "content")
        .agg(F.min("subtrees").alias("subtrees"))
        .select("host", F.explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
        .filter(
            F.col("count") >= min(template_threshold.pages, in_article_threshold.pages)
        )
    )
    subtree, count = F.col("subtree"), F.col("count")
    page_counts = counts.filter(subtree == WHOLE_PAGE).select(
        "host", count.alias("pages")
    )
    aggregations = (
        F.collect_list(F.when(threshold.holds(count, F.col("pages")), subtree)).alias(
            name
        )
        for name, threshold in (
            ("template", template_threshold),
            ("fixed", in_article_threshold),
        )
    )
    recurring = counts.filter(subtree != WHOLE_PAGE).join(page_counts, "host")
    templates = materialize(
        recurring.groupBy("host").agg(*aggregations).hint("rebalance")
    )
    release_scratch_tables(counts)
    return templates


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        texts, removed_counts = zip(
            *(
                Page(row["text"]).main_text(
                    set(row["template"] or ()), set(row["fixed"] or ())
                )
                for row in batch.select(["text", "template", "fixed"]).to_pylist()
            )
        )
        id_columns = {name: batch[name] for name in ("page_id", "url")}
        yield pa.record_batch(
            {**id_columns, "text": texts, "n_template_subtrees": removed_counts}
        )


def extract_main_text(
    pages: DataFrame,
    template_threshold: RecurrenceThreshold = TEMPLATE_THRESHOLD,
    in_article_threshold: RecurrenceThreshold = IN_ARTICLE_THRESHOLD,
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` and ``n_template_subtrees`` removed.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with a space in document order. Null or empty ``html`` yields empty text. A
    page whose ``url`` is null or has no host gets no template and is cleaned using only its markup.
    """
    templates = detect_site_templates(pages, template_threshold, in_article_threshold)
    return (
        _with_host(pages)
        .join(templates, "host", "left")
        .mapInArrow(
            _extract_text_batches,
            "page_id long, url string, text string, n_template_subtrees long",
        )
    )
