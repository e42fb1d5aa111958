import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from dockroutes.operators.ordered import SLICE, OrderedGroups
from dockroutes.schemas import LONG, TEXT, build_schema
from tests.support import assert_same_rows, create_df

ROWS_SCHEMA = build_schema(key=TEXT, time=LONG, id=LONG, value=LONG)


def make_skewed_rows():
    """Generate a hot key, a large null group, a group with identical times and many small groups."""
    rng = random.Random(7)
    keys = (
        ["hot"] * 300
        + [None] * 100
        + ["stuck"] * 200
        + [f"k{n % 30}" for n in range(100)]
    )
    ids = rng.sample(range(10_000), len(keys))
    return [
        (key, 0 if key == "stuck" else rng.randrange(50), row_id, rng.randint(-5, 5))
        for key, row_id in zip(keys, ids)
    ]


def brute_force_window_values(rows, key_func):
    sorted_rows = sorted(rows, key=lambda row: (repr(key_func(row)), row[1], row[2]))
    for _, group_rows in groupby(sorted_rows, key_func):
        _, _, ids, values = zip(*group_rows)
        row_numbers = range(1, len(ids) + 1)
        yield from zip(
            ids, (None, *ids), (*ids[1:], None), accumulate(values), row_numbers
        )


def computed(groups):
    return (
        groups.with_previous("before", "id")
        .with_next("after", "id")
        .with_running_total("total", F.col("value"))
        .with_row_number("number")
        .rows()
        .select("id", "before.id", "after.id", "total", "number")
    )


def test_window_values_match_brute_force_in_single_slice(spark):
    groups = OrderedGroups.of(
        create_df(spark, ROWS_SCHEMA, make_skewed_rows()), ["key"], ["time", "id"]
    )
    assert groups.sliced.select(SLICE).distinct().count() == 1
    assert_same_rows(
        computed(groups),
        brute_force_window_values(make_skewed_rows(), lambda row: row[0]),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_values_match_brute_force_across_slices(spark, sliced_groups, keys):
    rows = make_skewed_rows()
    duplicated_df = create_df(spark, ROWS_SCHEMA, rows + rows[:50] + rows[:1] * 400)
    groups = OrderedGroups.of(duplicated_df, keys, ["time", "id"], drop_copies=True)
    assert_same_rows(
        computed(groups),
        brute_force_window_values(rows, lambda row: row[0] if keys else None),
    )


def test_large_group_with_identical_times_is_split_across_slices(spark, sliced_groups):
    groups = OrderedGroups.of(
        create_df(spark, ROWS_SCHEMA, make_skewed_rows()), ["key"], ["time", "id"]
    )
    slice_sizes = Counter(
        row[SLICE] for row in groups.sliced.filter("key = 'stuck'").collect()
    )
    assert slice_sizes.total() == 200 and max(slice_sizes.values()) <= 100


def test_only_groups_at_slice_boundaries_are_summarised(spark, sliced_groups):
    groups = OrderedGroups.of(
        create_df(spark, ROWS_SCHEMA, make_skewed_rows()), ["key"], ["time", "id"]
    )
    boundary_keys_df = groups.at_edges.select(SLICE, "key").distinct()
    keys_per_slice = Counter(row[SLICE] for row in boundary_keys_df.collect())
    assert len(keys_per_slice) > 4 and max(keys_per_slice.values()) <= 2


@pytest.mark.parametrize("drop_copies", [False, True])
def test_source_is_scanned_at_most_twice(spark, sliced_groups, drop_copies):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source_df = create_df(spark, ROWS_SCHEMA, make_skewed_rows()).mapInArrow(
        count_rows_read, ROWS_SCHEMA
    )
    groups = OrderedGroups.of(
        source_df, ["key"], ["time", "id"], drop_copies=drop_copies
    )
    assert_same_rows(
        computed(groups),
        brute_force_window_values(make_skewed_rows(), lambda row: row[0]),
    )
    assert rows_read.value <= 2 * len(make_skewed_rows())
