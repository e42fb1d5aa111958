import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockroutes.llm import queries, sharding
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    load_sample_rows,
)
from tests.support import assert_same_rows, data_dir


def brute_force_minimax_shard_size(sizes, num_shards):
    """Return the smallest possible maximum shard size by trying every contiguous partitioning."""
    offsets = [0, *accumulate(sizes)]

    @cache
    def compute_minimax_size(start, remaining_shards):
        if remaining_shards == 1:
            return offsets[-1] - offsets[start]
        ends = range(start, len(offsets))
        return min(
            max(
                offsets[end] - offsets[start],
                compute_minimax_size(end, remaining_shards - 1),
            )
            for end in ends
        )

    return compute_minimax_size(0, num_shards)


def run_boundary_search(sizes, num_shards):
    """Return the shard sizes and the boundary ranks requested in each search round."""
    offsets = [0, *accumulate(sizes)]
    requested_ranks = []

    def get_offsets(ranks):
        requested_ranks.append(ranks)
        return {rank: offsets[rank] for rank in ranks}

    ends = sharding.minimax_ends(len(sizes), offsets[-1], num_shards, get_offsets)
    return [
        offsets[end] - offsets[start] for start, end in pairwise([0, *ends])
    ], requested_ranks


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(1, 9) | st.integers(1, 900), max_size=40), st.integers(1, 9)
)
def test_boundary_search_minimizes_largest_shard(sizes, num_shards):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sharding, "FAN_OUT", 2)
        shard_sizes, _ = run_boundary_search(sizes, num_shards)
    assert sum(shard_sizes) == sum(sizes) and max(
        shard_sizes
    ) == brute_force_minimax_shard_size(sizes, num_shards)
    assert len(shard_sizes) == num_shards and all(shard_sizes[: len(sizes)])


def test_boundary_search_balances_skewed_groups_with_few_lookups():
    rng = random.Random(1)
    sizes = [int(rng.lognormvariate(7, 1)) + 16 for _ in range(2_000_000)]
    sizes[700_000] = outlier_size = sum(sizes) // 2
    shard_sizes, requested_ranks = run_boundary_search(sizes, 40)
    assert (
        len(requested_ranks) <= 12 and sum(map(len, requested_ranks)) < len(sizes) / 20
    )
    assert (
        max(shard_sizes) == outlier_size
        and sorted(shard_sizes)[-2] < 1.1 * 2 * outlier_size / 39
    )


def check_assignment(assignments, rows, num_shards):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded]
    assert_same_rows(
        [(row.doc_id, row.size, row.text_crc32) for row in assignments], expected
    )
    slots_by_shard = defaultdict(list)
    shards_by_checksum = defaultdict(set)
    shard_sizes = Counter()
    group_sizes = Counter()
    for row in sorted(assignments, key=lambda row: (row.shard, row.slot)):
        slots_by_shard[row.shard].append(row.slot)
        shards_by_checksum[row.text_crc32].add(row.shard)
        shard_sizes[row.shard] += row.size
        group_sizes[row.text_crc32] += row.size
    assert list(slots_by_shard) == list(range(num_shards))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_checksum.values())
    return list(shard_sizes.values()), list(group_sizes.values())


def test_shards_and_writes_edge_case_and_duplicate_rows_without_loss(
    spark, sliced_groups, tmp_path
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(rng, rng.randrange(200)) for _ in range(60)),
        *["same"] * 90,
    ]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (None, "no id"),
        (5, generate_random_text(rng, 1000)),
    ]
    docs_df = create_documents_df(spark, rows)
    assignments = sharding.assign_shards(docs_df, 6).collect()
    shard_sizes, group_sizes = check_assignment(assignments, rows, 6)
    assert max(shard_sizes) == brute_force_minimax_shard_size(group_sizes, 6)

    sharding.write_shards(docs_df, str(tmp_path / "shards"), 6)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert written_df.columns == [*docs_df.columns, "shard"]
    assert_same_rows(written_df.select("doc_id", "text"), rows)
    assert_same_rows(
        written_df.select("doc_id", "shard"), [(r.doc_id, r.shard) for r in assignments]
    )


def test_balanced_shards_query_returns_forty_similarly_sized_shards(spark):
    assignments = queries.balanced_shards(spark, data_dir("sf0.01")).collect()
    rows = [(row["doc_id"], row["text"]) for row in load_sample_rows("documents")]
    shard_sizes, group_sizes = check_assignment(assignments, rows, 40)
    assert all(
        abs(size - sum(shard_sizes) / 40) <= max(group_sizes) for size in shard_sizes
    )
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}
