import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from dockroutes.operators.ranges import (
    _split_into_tile_runs,
    _with_minute_bounds,
    count_in_ranges,
    filter_by_ranges,
)
from dockroutes.schemas import LONG, TEXT, TIME, build_schema
from tests.support import assert_same_rows, create_df

TRIPS_SCHEMA = build_schema(station=TEXT, far=TEXT, start_time=TIME)
RANGES_SCHEMA = build_schema(
    range_id=LONG, station=TEXT, time_start=TIME, time_end=TIME
)
# The second base timestamp produces times spanning the Unix epoch, to cover negative tile indices.
BASE_TIMESTAMPS = [datetime(2024, 2, 25), datetime(1969, 12, 20)]


def sample(origin, num_ranges):
    """Generate trips and ranges at, just before and just after the boundaries of every tile size."""
    rng = random.Random(3)

    def make_timestamp():
        return origin + timedelta(
            days=rng.choice([0, 1, 7, 8, 12, 14, 30]),
            hours=rng.choice([0, 0, 2, 23]),
            minutes=rng.choice([0, 0, 1, 59]),
            seconds=rng.choice([0, 0, 1e-6, 30, 59, 59.5]),
        )

    trips = [
        (rng.choice("aab"), rng.choice("xyz"), make_timestamp()) for _ in range(1500)
    ]
    bounds = [(make_timestamp(), make_timestamp()) for _ in range(num_ranges)]
    bounds += [
        (start, start + timedelta(seconds=rng.choice([0, 20, 70])))
        for start, _ in bounds
    ]
    bounds += [
        bounds[0],
        (None, make_timestamp()),
        (make_timestamp(), None),
        (origin + timedelta(days=30), datetime.max),
    ]
    ranges = [(n, rng.choice([*"aabc", None]), *pair) for n, pair in enumerate(bounds)]
    return [*trips, ("a", "x", None), (None, "x", origin)], ranges


@pytest.mark.parametrize("origin", BASE_TIMESTAMPS)
@pytest.mark.parametrize("keyed", [True, False])
def test_tiled_counts_match_brute_force_range_join(spark, origin, keyed):
    trips, ranges = sample(origin, 200)
    expected = Counter(
        (range_id, other_station)
        for range_id, range_station, start, end in ranges
        for station, other_station, time in trips
        if start and end and time and start <= time <= end
        if not keyed or (station and station == range_station)
    )
    counts_df = count_in_ranges(
        create_df(spark, TRIPS_SCHEMA, trips),
        create_df(spark, RANGES_SCHEMA, ranges),
        ["station"] * keyed,
        ["far"],
    )
    assert_same_rows(
        counts_df.select("range_id", "far", "trip_count"),
        [(*key, n) for key, n in expected.items()],
    )


@pytest.mark.parametrize("origin", BASE_TIMESTAMPS)
@pytest.mark.parametrize("inclusive", [True, False])
def test_overlapping_ranges_do_not_duplicate_trips(spark, origin, inclusive):
    trips, ranges = sample(origin, 3)
    bounds = [(start, end) for *_, start, end in ranges if start and end]

    def is_in_any_range(time):
        return any(s <= time <= e if inclusive else s < time < e for s, e in bounds)

    expected = [row for row in trips if row[2] and is_in_any_range(row[2])]
    assert 0 < len(expected) < len(trips) - 2
    filtered_df = filter_by_ranges(
        create_df(spark, TRIPS_SCHEMA, trips),
        create_df(spark, RANGES_SCHEMA, ranges),
        inclusive=inclusive,
    )
    assert_same_rows(filtered_df, expected)


def test_very_wide_range_uses_few_tiles_and_scans_trips_once(spark):
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    times = [datetime(2, 3, 4), BASE_TIMESTAMPS[0], datetime(9999, 12, 30)]
    trips_df = create_df(
        spark, TRIPS_SCHEMA, [("a", "x", time) for time in times]
    ).filter(count_rows_udf())
    wide_ranges_df = create_df(
        spark,
        RANGES_SCHEMA,
        [(n, "a", datetime(1, 2, 3, 4), datetime.max) for n in range(99)],
    )
    counts_df = count_in_ranges(trips_df, wide_ranges_df, ["station"], ["far"])
    assert_same_rows(
        counts_df.select("range_id", "trip_count"), [(n, 3) for n in range(99)]
    )
    assert rows_read.value == 3
    tile_runs_df = _split_into_tile_runs(_with_minute_bounds(wide_ranges_df.limit(1)))
    assert tile_runs_df.selectExpr("sum(high - low)").first()[0] < 400
