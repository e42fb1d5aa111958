"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Shingle sets are compared in size-banded tiles (see :mod:`dockroutes.llm.tiles`). Tiling the whole
corpus would be quadratic, so three steps first prune the candidates without losing any matches:

1. Identical sets are deduplicated and identified by a 64-bit fingerprint.
2. Shingles unique to one set are dropped; they count only towards its size.
3. Two matching sets must share one of the rarest shingles of each (prefix filtering). A shingle's
   *anchor* is the minimum id of the sets with that shingle in their prefix, and sets that share an
   anchor are tiled together. Frequent passages sort last, so they generate no candidate pairs.

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
yields a single shingle. Rows with no words or a null id never match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockroutes.llm import arrays, tiles
from dockroutes.llm.components import connected_components
from dockroutes.llm.corpus import (
    ROW_KEY,
    columns_by_name,
    join_findings,
    select_keyed_texts,
    row_key,
)
from dockroutes.llm.sieve import (
    Records,
    concat,
    resolve_records,
    split_singletons,
    take,
)
from dockroutes.operators.skew import prepare_skew_join_lookup
from dockroutes.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A band of m sets is split into about sqrt(m / SMALL_BLOCK_SETS) blocks, or more if a block
# would exceed BLOCK_SHINGLES. Each tile contains one or two blocks.
SMALL_BLOCK_SETS = 64
BLOCK_SHINGLES = 1 << 20

POSTING = {"key": np.int64, "set_id": np.int64}
# The id of the empty set. In a posting, it is a sentinel that only marks the shingle as shared.
NO_SET = 0
MEMBERS = "doc_id long, text_hash int, set_id long, n_shingles long"


def _validate_params(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("A shingle needs a word, and the threshold must lie in (0, 1]")
    return Fraction(threshold).limit_denominator(1_000_000)


def _shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles, shingle count and set id of each text."""
    shingles, offsets = arrays.hash_shingles(
        *arrays.hash_words(pc.ascii_lower(texts)), width
    )
    shingles = shingles.view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.append(arrays.run_start_mask(shingles), True)
    is_new[offsets] = True
    shingles = shingles[is_new[:-1]]
    offsets = arrays.lengths_to_offsets(is_new)[offsets]
    return (
        shingles,
        np.diff(offsets),
        np.diff(arrays.lengths_to_offsets(shingles)[offsets]),
    )


def _compute_set_memberships(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        _, sizes, set_ids = _shingle_sets(batch["text"], width)
        keys = {name: batch[name] for name in ROW_KEY}
        yield pa.record_batch({**keys, "set_id": set_ids, "n_shingles": sizes})


def _build_postings(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Records]:
    for batch in arrays.split_batches(batches):
        shingles, sizes, set_ids = _shingle_sets(batch["text"], width)
        yield {"key": shingles, "set_id": np.repeat(set_ids, sizes)}


def _resolve_postings(postings: Records) -> tuple[Records, Records]:
    """Resolve postings of shingles shared by multiple sets, leaving one pending per shingle."""
    singletons, repeated = split_singletons(postings)
    repeated = take(repeated, np.lexsort((repeated["set_id"], repeated["key"])))
    repeated = take(
        repeated, arrays.run_start_mask(repeated["key"], repeated["set_id"])
    )
    is_first = arrays.run_start_mask(repeated["key"])
    shared = ~(is_first & np.roll(is_first, -1))
    pending = {
        "key": repeated["key"],
        "set_id": np.where(shared, NO_SET, repeated["set_id"]),
    }
    return take(repeated, shared & (repeated["set_id"] != NO_SET)), concat(
        singletons, take(pending, is_first)
    )


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set must share with another to meet the threshold."""
    ceil_numerator = (
        F.col("n_shingles") * threshold.numerator + threshold.denominator - 1
    )
    return F.call_function("div", ceil_numerator, F.lit(threshold.denominator))


def _build_set_tables(
    docs: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, ...]:
    """Build the row-to-set mapping, the distinct sets, and the sets with enough overlap to match."""
    texts = select_keyed_texts(docs)
    has_id = F.col("doc_id").isNotNull()
    members = texts.mapInArrow(partial(_compute_set_memberships, width=width), MEMBERS)
    members, metrics = materialize_with_metrics(
        members.withColumn("set_id", F.when(has_id, F.col("set_id")).otherwise(NO_SET)),
        shingles=F.sum("n_shingles"),
    )
    sets = materialize(
        members.filter(F.col("set_id") != NO_SET)
        .groupBy("set_id", "n_shingles")
        .agg(F.min(F.struct(*ROW_KEY)).alias("first"), F.count("*").alias("copies"))
    )

    def build_candidates() -> DataFrame:
        postings = partial(_build_postings, width=width)
        return (
            resolve_records(
                texts.filter(has_id),
                postings,
                _resolve_postings,
                POSTING,
                metrics["shingles"] or 0,
            )
            .groupBy("set_id")
            .agg(F.sort_array(F.collect_set("key")).alias("shingles"))
            .join(sets, "set_id")
            .filter(F.size("shingles") >= _min_overlap(threshold))
            .select("set_id", "first.doc_id", "copies", "n_shingles", "shingles")
        )

    return members, sets, materialize_with_cleanup(docs.sparkSession, build_candidates)


def _select_anchors(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sorted ``anchors`` of each set that shares a prefix shingle with another set."""
    prefix_length = F.size("shingles") - _min_overlap(threshold) + 1
    postings = candidates.withColumn("prefix_length", prefix_length).select(
        "set_id", "prefix_length", F.explode("shingles").alias("shingle")
    )
    frequency_window = Window.partitionBy("set_id").orderBy("count", "shingle")
    prefixes = materialize(
        postings.join(
            prepare_skew_join_lookup(postings.groupBy("shingle").count()), "shingle"
        )
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter((F.col("rank") <= F.col("prefix_length")) & (F.col("count") > 1))
        .select("set_id", "shingle")
    )
    shingle_anchors = prefixes.groupBy("shingle").agg(
        F.min("set_id").alias("anchor"), F.count("*").alias("holders")
    )
    return (
        prefixes.join(
            prepare_skew_join_lookup(shingle_anchors.filter(F.col("holders") > 1)),
            "shingle",
        )
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_set("anchor")).alias("anchors"))
    )


def _assign_tiles(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign candidate sets to tiles, returning one row per set and tile.

    Sizes two bands apart differ by more than the threshold allows, so a block is paired only with
    blocks in its own band and the two adjacent bands.
    """
    band = F.floor(F.log("n_shingles") / (1e-6 - math.log(threshold)))
    anchored_sets = materialize(_select_anchors(candidates, threshold)).join(
        candidates, "set_id"
    )
    banded_sets = anchored_sets.select(
        "*", band.alias("band"), F.explode("anchors").alias("anchor")
    )

    min_blocks = F.sum(F.size("shingles")) / BLOCK_SHINGLES
    n_blocks = F.ceil(F.greatest(F.sqrt(F.count("*") / SMALL_BLOCK_SETS), min_blocks))
    layouts = (
        banded_sets.groupBy("anchor", "band")
        .agg(n_blocks.alias("n_blocks"))
        .groupBy("anchor")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("band", "n_blocks"))).alias(
                "layout"
            )
        )
    )

    def make_block_key(band: Column, index: Column) -> Column:
        return F.struct(band.alias("band"), index.alias("number"))

    def list_blocks(band: Column) -> Column:
        indices = F.sequence(F.lit(0), F.try_element_at("layout", band) - 1)
        return F.coalesce(
            F.transform(indices, lambda index: make_block_key(band, index)), F.array()
        )

    band, partner_block = F.col("band"), F.col("partner")
    own_block = make_block_key(band, F.pmod("set_id", F.element_at("layout", band)))
    partner_blocks = F.concat(
        list_blocks(band - 1), list_blocks(band), list_blocks(band + 1)
    )
    # Use a struct key: with separate columns, Spark would reuse the join's partitioning by anchor.
    tile = F.struct(
        "anchor",
        F.least(own_block, partner_block),
        F.greatest(own_block, partner_block),
    )
    return (
        banded_sets.join(materialize(layouts), "anchor")
        .withColumn("partner", F.explode(partner_blocks))
        .select(
            tile.alias("tile"),
            (own_block <= partner_block).alias("on_left"),
            F.filter("anchors", lambda anchor: anchor < F.col("anchor")).alias(
                "earlier_anchors"
            ),
            *candidates.columns,
        )
    )


def _compare_per_tile(
    candidates: DataFrame,
    threshold: Fraction,
    compare: Callable[[pa.Table, Fraction], pa.Table],
    schema: str,
) -> DataFrame:
    def compare_tile(tile: pa.Table) -> pa.Table:
        return compare(tile, threshold)

    return (
        _assign_tiles(candidates, threshold)
        .groupBy("tile")
        .applyInArrow(compare_tile, schema)
    )


def _compute_groups(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each row with ``n_links`` and ``leader``, the key of its group's representative."""
    members, sets, candidates = _build_set_tables(docs, width, threshold)
    schema = "set_id long, root long, n_links long"
    forests = materialize(
        _compare_per_tile(candidates, threshold, tiles.linked_forest, schema)
    )
    linked_sets = materialize(
        forests.groupBy("set_id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(
            connected_components(forests.select("set_id", "root")).toDF(
                "set_id", "group"
            ),
            "set_id",
        )
        .join(sets.select("set_id", "first"), "set_id")
    )
    leaders = linked_sets.groupBy("group").agg(F.min("first").alias("leader"))
    sets_with_leader = linked_sets.drop("first").join(
        prepare_skew_join_lookup(leaders), "group"
    )
    set_groups = sets.join(sets_with_leader, "set_id", "left").select(
        "set_id",
        F.coalesce("leader", "first").alias("leader"),
        (F.col("copies") - 1 + F.zeroifnull("n_links")).alias("n_links"),
    )
    return members.join(prepare_skew_join_lookup(set_groups), "set_id", "left").select(
        *ROW_KEY,
        "n_shingles",
        F.coalesce("leader", F.struct(*ROW_KEY)).alias("leader"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def _materialize_groups(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    exact_threshold = _validate_params(width, threshold)
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _compute_groups(docs, width, exact_threshold)
    )


def find_similarity_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    Two rows are linked if their similarity is at least ``threshold``; duplicate rows are linked
    like any other copies. ``component_id`` is the minimum id in the row's connected component.
    """
    return _materialize_groups(docs, width, threshold).select(
        "doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id"), "n_links"
    )


def find_similar_pairs(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and the representative document of each row's set.

    The first DataFrame has ``doc_id`` < ``other_id`` and their ``similarity``; the second has
    ``doc_id`` and ``representative_id``. Rows with identical sets are not expanded into pairs.
    """
    exact_threshold = _validate_params(width, threshold)
    members, sets, candidates = _build_set_tables(docs, width, exact_threshold)
    schema = "doc_id long, other_id long, similarity double"
    membership = members.join(sets.select("set_id", "first"), "set_id", "left").select(
        "doc_id", F.coalesce("first.doc_id", "doc_id").alias("representative_id")
    )
    return (
        _compare_per_tile(candidates, exact_threshold, tiles.linked_pairs, schema),
        membership,
    )


def remove_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the lowest-id row of each similarity group, deduplicating rows with equal id and text."""
    groups = _materialize_groups(docs, width, threshold)
    leader_rows = join_findings(
        docs, groups.filter(F.col("leader") != F.struct(*ROW_KEY)), "left_anti"
    )
    tiebreak_cols = [
        column for name, column in columns_by_name(docs).items() if name != "text"
    ]
    dedup_window = Window.partitionBy(row_key(docs)).orderBy(
        F.to_json(F.struct(*tiebreak_cols))
    )
    ranked = leader_rows.select(
        F.struct("*").alias("row"), F.row_number().over(dedup_window).alias("copy")
    )
    return ranked.filter(F.col("copy") == 1).select("row.*")
