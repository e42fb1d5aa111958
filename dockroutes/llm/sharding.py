"""Partition an ordered corpus into contiguous shards, minimizing the largest shard size.

Identical texts form a group that is never split, and groups are ordered by their minimum id. The
smallest feasible capacity is found by binary search with a greedy feasibility check.

The check only needs the group boundaries next to its split points. Spark computes every group's
offset, and the search starts with a few of them, relaxing the problem to allow splits anywhere in
between. When a split point falls inside such an interval, finer boundaries are fetched and the
search is rerun. Once all split points are real boundaries, the result attains the relaxation's
lower bound and is therefore optimal.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockroutes.llm.corpus import or_empty
from dockroutes.operators.ordered import OrderedGroups
from dockroutes.storage import files
from dockroutes.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
# Number of subdivisions for an interval containing a split point, and for each adjacent interval.
FAN_OUT = 128


class _Boundaries:
    """The group boundaries fetched so far, as group ranks and their cumulative sizes."""

    def __init__(self, offsets: Mapping[int, int], n_shards: int) -> None:
        self.ranks = sorted(offsets)
        self.offsets = [offsets[rank] for rank in self.ranks]
        self.shards, self.total = n_shards, self.offsets[-1]

    def greedy_ends(self, capacity: int) -> list[int]:
        """Return shard end offsets from greedy packing. An oversized group gets its own shard."""
        ends = [0]
        while len(ends) <= self.shards and ends[-1] < self.total:
            max_end = min(ends[-1] + capacity, self.total)
            index = bisect_right(self.offsets, max_end) - 1
            if max_end == self.total or self.ranks[index + 1] - self.ranks[index] > 1:
                ends.append(max_end)
            else:
                ends.append(
                    self.offsets[index if self.offsets[index] > ends[-1] else index + 1]
                )
        return ends

    def best_ends(self) -> list[int]:
        """Return the greedy split points at the smallest capacity that fits all groups."""
        capacity = bisect_left(
            range(self.total + 1),
            True,
            key=lambda size: self.greedy_ends(size)[-1] == self.total,
        )
        return self.greedy_ends(capacity)[1:]

    def ranks_near(self, split_points: list[int]) -> set[int]:
        """Return the ranks to fetch around split points that are not on a known boundary."""
        ranks_to_fetch = set()
        for split_point in split_points:
            index = bisect_right(self.offsets, split_point) - 1
            if self.offsets[index] != split_point:
                for interval in range(
                    max(index - 1, 0), min(index + 2, len(self.ranks) - 1)
                ):
                    first, last = self.ranks[interval : interval + 2]
                    ranks_to_fetch.update(
                        range(first, last, -(-(last - first) // FAN_OUT))[1:]
                    )
        return ranks_to_fetch


def minimax_ends(
    n_groups: int,
    total: int,
    n_shards: int,
    fetch_offsets: Callable[[set[int]], Mapping[int, int]],
) -> list[int]:
    """Return the cumulative group count at the end of each shard.

    ``fetch_offsets`` maps each requested ``n`` to the total size of the first ``n`` groups. Each
    call requests at most ``3 * FAN_OUT`` ranks per shard, and there are O(log n_groups) calls.
    """
    known_offsets = {0: 0, n_groups: total}
    while True:
        boundaries = _Boundaries(known_offsets, n_shards)
        split_points = boundaries.best_ends()
        if not (ranks_to_fetch := boundaries.ranks_near(split_points)):
            break
        known_offsets |= fetch_offsets(ranks_to_fetch)
    ends = [
        boundaries.ranks[bisect_left(boundaries.offsets, offset)]
        for offset in split_points
    ]
    ends += [n_groups] * (n_shards - len(ends))
    # Reserve one group for each later shard. This never increases the maximum shard size.
    n_nonempty = min(n_shards, n_groups)
    return [
        min(end, n_groups - n_nonempty + shard_number)
        for shard_number, end in enumerate(ends, start=1)
    ]


def _shard_for_rank(rank: Column, ends: list[int]) -> Column:
    """Count the sorted ``ends`` that are less than ``rank``, using binary search."""
    steps = [1 << power for power in reversed(range(len(ends).bit_length()))]
    ends_array = F.split(F.lit(",".join(map(str, ends))), ",").cast("array<bigint>")
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda index, step: F.when(
            F.get(ends_array, index + step - 1) < rank, index + step
        ).otherwise(index),
    )


def _assign_group_shards(rows: DataFrame, n_shards: int) -> DataFrame:
    """Return each ``digest`` with its 1-based group ``rank`` and assigned ``shard``."""
    spark = rows.sparkSession
    sizes = rows.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.sum("size").alias("size")
    )
    groups, metrics = materialize_with_metrics(
        OrderedGroups.of(sizes, [], ["first", "digest"])
        .with_row_number("rank")
        .with_running_total("offset", F.col("size"))
        .rows()
        .select("digest", "rank", "offset"),
        count=F.count("*"),
        total=F.max("offset"),
    )

    def fetch_offsets(ranks: set[int]) -> dict[int, int]:
        ranks_array = F.split(F.lit(",".join(map(str, ranks))), ",").cast(
            "array<bigint>"
        )
        requested_ranks = spark.range(1).select(F.explode(ranks_array).alias("rank"))
        matched_groups = groups.join(F.broadcast(requested_ranks), "rank", "left_semi")
        return dict(matched_groups.select("rank", "offset").collect())

    ends = minimax_ends(
        metrics["count"], metrics["total"] or 0, n_shards, fetch_offsets
    )
    return groups.select(
        "digest", "rank", _shard_for_rank(F.col("rank"), ends).alias("shard")
    )


def _digest(text: Column | str) -> Column:
    return F.unhex(F.substring(F.sha2(or_empty(text), 256), 1, 32))


def _materialize_row_sizes(docs: DataFrame, n_shards: int) -> DataFrame:
    if n_shards < 1:
        raise ValueError(f"There must be at least one shard, not {n_shards}")
    text = or_empty("text")
    return materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            _digest(text).alias("digest"),
            F.monotonically_increasing_id().alias("copy"),
        )
    )


def assign_shards(docs: DataFrame, n_shards: int = SHARDS) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32`` and 0-based ``shard`` and ``slot``.

    A row's size is its text's UTF-8 byte length plus 16, with null text treated as empty. Slots are
    consecutive and ordered by group, then by id with nulls first; duplicate rows each get a slot.
    A group too large for an even split gets its own shard while the rest are balanced. Shards are
    empty only if there are fewer groups than shards.
    """

    def build_assignments() -> DataFrame:
        rows = _materialize_row_sizes(docs, n_shards)
        sharded = materialize(
            rows.join(_assign_group_shards(rows, n_shards), "digest").drop("digest")
        )
        ordered = OrderedGroups.of(sharded, ["shard"], ["rank", "doc_id", "copy"])
        numbered = (
            ordered.with_row_number("slot").rows().withColumn("slot", F.col("slot") - 1)
        )
        return numbered.select("doc_id", "size", "text_crc32", "shard", "slot")

    return materialize_with_cleanup(docs.sparkSession, build_assignments)


def write_shards(docs: DataFrame, output_dir: str, n_shards: int = SHARDS) -> None:
    """Write all rows as Parquet, with one ``shard=N`` partition per :func:`assign_shards` shard.

    Multiple tasks write each shard, and reading its files in name order yields rows in slot order.
    An existing ``shard`` column is replaced.
    """
    groups = _assign_group_shards(_materialize_row_sizes(docs, n_shards), n_shards)
    rows = docs.drop("shard").select(
        F.struct("*").alias("row"), _digest("text").alias("digest")
    )
    sort_keys = ["shard", "rank", "row.doc_id"]
    sorted_rows = (
        rows.join(groups, "digest")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    files.write_table(sorted_rows.select("row.*", "shard"), output_dir, ["shard"])
