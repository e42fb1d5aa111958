import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from dockroutes.llm import arrays, jaccard, queries, sieve, tiles
from dockroutes.llm.components import connected_components
from dockroutes.schemas import LONG, build_schema
from dockroutes.session import overridden
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    get_physical_plan,
    generate_random_text,
    load_sample_rows,
)
from tests.support import assert_same_rows, data_dir, create_df


def get_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_components(rows, width, percent):
    """Compare all pairs and yield each row's ID, shingle count, component ID and degree."""
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    labels, degrees = list(range(len(rows))), Counter()
    valid_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]
    for left, right in combinations(valid_indices, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees.update((left, right))
            if labels[left] != labels[right]:
                labels = [
                    labels[left] if label == labels[right] else label
                    for label in labels
                ]
    for i, (doc_id, _) in enumerate(rows):
        component_id = min(
            row[0] for row, label in zip(rows, labels) if label == labels[i]
        )
        yield doc_id, len(shingle_sets[i]), component_id, degrees[i]


def make_edge_case_rows():
    """Build near-duplicate clusters, a similarity chain, shared boilerplate, duplicates and edge cases."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "One Two",
        "one\ttwo ",
        "É a",
        "é a",
        "a " * 500,
        "a a a a a",
    ]
    for cluster_size, num_words in ((60, 80), (8, 30), (8, 300), (2, 30_000)):
        original = generate_random_text(rng, num_words)
        texts += [
            apply_random_edits(rng, original, rng.randrange(num_words // 20 + 2))
            for _ in range(cluster_size)
        ]
    texts.append(generate_random_text(rng, 150))
    for _ in range(40):
        texts.append(
            texts[-1] + " " + generate_random_text(rng, len(texts[-1].split()) // 9)
        )
    boilerplate = generate_random_text(rng, 60)
    texts += [
        f"{boilerplate} {generate_random_text(rng, rng.randrange(40))}"
        for _ in range(40)
    ]
    texts += [texts[30]] * 80
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [
        *rows,
        *rows[25:35],
        (None, texts[30]),
        (None, None),
        (rows[40][0], generate_random_text(rng, 20)),
    ]


@pytest.mark.parametrize("width, percent", [(4, 85), (1, 50), (5, 100)])
def test_similarity_groups_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard, "SMALL_BLOCK_SETS", 2)
    monkeypatch.setattr(sieve, "BYTES_AT_ONCE", 80_000)
    monkeypatch.setattr(arrays, "PIECE_BYTES", 5000)
    rows = make_edge_case_rows()
    actual_df = jaccard.find_similarity_groups(
        create_documents_df(spark, rows), width, percent / 100
    )
    assert_same_rows(actual_df, brute_force_components(rows, width, percent))


def test_threshold_is_inclusive_and_pairs_are_unique(spark):
    words = [f"w{n}" for n in range(20)]
    rows = [(n, " ".join(words[:n])) for n in (20, 17, 16, 10)] + [
        (30, " ".join(words))
    ]
    pairs_df, membership_df = jaccard.find_similar_pairs(
        create_documents_df(spark, rows), width=1, threshold=0.85
    )
    assert_same_rows(pairs_df, [(17, 20, 0.85), (16, 17, 16 / 17)])
    assert_same_rows(membership_df, [(10, 10), (16, 16), (17, 17), (20, 20), (30, 20)])


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    rng = random.Random(2)
    text = generate_random_text(rng, 200)
    other_text = generate_random_text(rng, 50)
    rows = [
        (3, text),
        (3, text),
        (4, apply_random_edits(rng, text, 1)),
        (4, other_text),
        (5, None),
        (None, text),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = jaccard.remove_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [rows[0], *rows[3:]])


def test_shared_passage_alone_does_not_assign_documents_to_same_tile(spark):
    rng = random.Random(3)
    passage = generate_random_text(rng, 60)
    originals = [f"{passage} {generate_random_text(rng, 60)}" for _ in range(50)]
    texts = [*originals, *(f"{text} end" for text in originals)]
    _, _, candidates_df = jaccard._build_set_tables(
        create_documents_df(spark, enumerate(texts)), 5, Fraction(4, 5)
    )
    tiled_df = jaccard._assign_tiles(candidates_df, Fraction(4, 5))
    anchor_sets_df = tiled_df.select("tile.anchor", "set_id").distinct()
    assert {
        row["count"] for row in anchor_sets_df.groupBy("anchor").count().collect()
    } == {2}


def test_candidates_are_partitioned_by_tile_rather_than_anchor(spark):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df, _ = jaccard.find_similar_pairs(
            create_documents_df(spark, [(1, "a b"), (2, "a b c")]), 1, 0.5
        )
        assert "hashpartitioning(tile" in get_physical_plan(pairs_df)


def test_signatures_upper_bound_overlap_and_prune_disjoint_sets():
    hashes = np.random.default_rng(4).integers(-(2**63), 2**63, 1000)
    shingle_sets = [np.sort(hashes[start : start + 300]) for start in (0, 10, 100, 600)]
    values = np.concatenate(shingle_sets)
    offsets = arrays.lengths_to_offsets([300] * 4)
    bitmaps = tiles.signatures(values, offsets)
    upper_bounds = (600 - np.bitwise_count(bitmaps ^ bitmaps[0]).sum(axis=1)) // 2
    assert tiles.overlaps(values, offsets, 0, np.arange(4)).tolist() == [
        300,
        290,
        200,
        0,
    ]
    assert all(upper_bounds >= [300, 290, 200, 0]) and upper_bounds[3] < 220


def test_connected_components_handles_long_chains_and_stars(spark):
    nodes = random.Random(5).sample(range(10**9), 700)
    chain, star = nodes[:500], nodes[500:]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star)]
    expected = [
        (node, min(component)) for component in (chain, star) for node in component
    ]
    assert_same_rows(
        connected_components(create_df(spark, build_schema(a=LONG, b=LONG), edges)),
        expected,
    )


def test_query_matches_brute_force_on_sample_table(spark):
    rows = [(row["doc_id"], row["text"]) for row in load_sample_rows("documents")]
    actual_df = queries.jaccard_components(spark, data_dir("sf0.01"))
    assert_same_rows(actual_df, brute_force_components(rows, 4, 85))
