"""Range joins between trips and a DataFrame of time ranges, implemented with equi-joins only.

Joining on station and then filtering by time would pair every trip at a busy station with every
request for it, and both sides grow with the system. Instead, trips are pre-aggregated into *tiles*
(time buckets from centuries down to a minute). Each range is covered by at most a few hundred
tiles, whose counts are summed. Ranges are rounded outward to whole minutes, then trips in the first
or last minute that fall outside the exact bounds are subtracted.

Ranges have the columns ``time_start`` and ``time_end``. Null or reversed bounds match nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockroutes.functions.times import EPOCH, epoch_seconds, timestamp_ntz_literal
from dockroutes.operators.counts import count_trips
from dockroutes.operators.filters import filter_not_null, filter_by_period
from dockroutes.operators.ordered import OrderedGroups
from dockroutes.operators.skew import prepare_skew_join_lookup
from dockroutes.periods import Period
from dockroutes.storage.scratch import materialize_with_metrics

BOUNDS = ("time_start", "time_end")
# Target number of duplicate ranges per salt value when joining them to their shared result.
COPIES_PER_SALT = 16
CELL_FACTOR_BITS = 6
MICROSECOND = timedelta(microseconds=1)

# Tile widths in minutes; each evenly divides the previous one.
MINUTES_PER_DAY = 24 * 60
TILE_WIDTHS = (
    2**18 * MINUTES_PER_DAY,
    2**13 * MINUTES_PER_DAY,
    2**8 * MINUTES_PER_DAY,
    8 * MINUTES_PER_DAY,
    MINUTES_PER_DAY,
    60,
    1,
)
# Sentinel width for a boundary minute, which retains exact trip timestamps.
EDGE = 0


def _epoch_minutes(timestamp_col: str) -> Column:
    return F.floor(epoch_seconds(F.col(timestamp_col)) / 60)


def _with_minute_bounds(ranges: DataFrame) -> DataFrame:
    """Drop null or reversed ranges and add the enclosing epoch-minute bounds ``[first, stop)``."""
    minute_bounds = {
        "first": _epoch_minutes("time_start"),
        "stop": _epoch_minutes("time_end") + 1,
    }
    return ranges.filter(F.col("time_start") <= F.col("time_end")).withColumns(
        minute_bounds
    )


def _filter_by_epoch_range(
    trips: DataFrame, start: int | None, stop: int | None, unit: timedelta
) -> DataFrame:
    """Keep trips starting in ``[start, stop)``, in units since the epoch. Prunes other months."""
    start_offset = (start or 0) * unit
    end_offset = (stop or 0) * unit - MICROSECOND
    return filter_by_period(trips, Period(EPOCH + start_offset, EPOCH + end_offset))


def _split_into_tile_runs(ranges: DataFrame) -> DataFrame:
    """Split each range into runs ``[low, high)`` of equal-width tiles, plus its boundary minutes."""
    start, stop = F.col("first"), F.col("stop")

    def build_run(width: int, low: Column, high: Column) -> Column:
        return F.struct(
            F.lit(width).alias("width"), low.alias("low"), high.alias("high")
        )

    runs = [
        build_run(
            TILE_WIDTHS[0],
            F.ceil(start / TILE_WIDTHS[0]),
            F.floor(stop / TILE_WIDTHS[0]),
        )
    ]
    for parent_width, width in pairwise(TILE_WIDTHS):
        low, high = F.ceil(start / width), F.floor(stop / width)
        parent_low = F.ceil(start / parent_width) * (parent_width // width)
        parent_high = F.floor(stop / parent_width) * (parent_width // width)
        runs.append(build_run(width, low, F.least(high, parent_low)))
        runs.append(build_run(width, F.greatest(parent_low, parent_high), high))

    starts_mid_minute = F.col("time_start") > timestamp_ntz_literal(EPOCH) + start.cast(
        "interval minute"
    )
    runs.append(
        build_run(
            EDGE, start, F.least(start + starts_mid_minute.cast("long"), stop - 1)
        )
    )
    runs.append(build_run(EDGE, stop - 1, stop))
    return ranges.select("*", F.inline(F.array(*runs))).filter(
        F.col("low") < F.col("high")
    )


def _count_trips_per_tile(
    trips: DataFrame,
    runs: DataFrame,
    join_keys: Sequence[str],
    group_by: Sequence[str],
    max_range_minutes: int,
) -> DataFrame:
    """Count trips per tile that fits in the longest range, using sub-day tiles only where needed."""
    widths = [
        width
        for width in TILE_WIDTHS
        if width <= max(max_range_minutes, MINUTES_PER_DAY)
    ]
    tile_minutes = F.greatest(F.col("width"), F.lit(1))
    intraday_bounds = (
        runs.filter(F.col("width") < MINUTES_PER_DAY)
        .groupBy(
            *join_keys,
            F.floor(F.col("low") * tile_minutes / MINUTES_PER_DAY).alias("day"),
        )
        .agg(
            F.min(F.col("low") * tile_minutes).alias("detail_first"),
            F.max(F.col("high") * tile_minutes - 1).alias("detail_last"),
        )
    )
    minute = F.col("minute")

    def build_tile(width: int) -> Column:
        exact_time = (
            F.col("start_time") if width == EDGE else F.lit(None).cast("timestamp_ntz")
        )
        tile_index = F.floor(minute / max(width, 1))
        return F.struct(
            F.lit(width).alias("width"),
            tile_index.alias("tile"),
            exact_time.alias("moment"),
        )

    tiles = F.when(
        minute.between(F.col("detail_first"), F.col("detail_last")),
        F.array(*map(build_tile, (*widths, EDGE))),
    ).otherwise(
        F.array(*(build_tile(width) for width in widths if width >= MINUTES_PER_DAY))
    )
    trip_tiles = (
        trips.withColumn("minute", _epoch_minutes("start_time"))
        .withColumn("day", F.floor(minute / MINUTES_PER_DAY))
        .join(prepare_skew_join_lookup(intraday_bounds), [*join_keys, "day"], "left")
        .select(*join_keys, *group_by, F.inline(tiles))
    )
    return count_trips(trip_tiles, *trip_tiles.columns)


def count_in_ranges(
    trips: DataFrame,
    ranges: DataFrame,
    join_keys: Sequence[str],
    group_by: Sequence[str],
) -> DataFrame:
    """Count the trips matching each row of ``ranges``, grouped by ``group_by``.

    A trip matches if it has the same ``join_keys`` and starts within the range's inclusive bounds.
    The result has the columns of ``ranges``, ``group_by`` and ``trip_count``. Duplicate ranges are
    computed only once.
    """
    range_keys = [*join_keys, *BOUNDS]
    num_salts = F.ceil(F.count("*") / COPIES_PER_SALT).alias("salts")
    distinct_ranges, metrics = materialize_with_metrics(
        _with_minute_bounds(
            filter_not_null(ranges, *range_keys).groupBy(*range_keys).agg(num_salts)
        ),
        first=F.min("first"),
        stop=F.max("stop"),
        longest=F.zeroifnull(F.max(F.col("stop") - F.col("first"))),
    )
    trips = _filter_by_epoch_range(
        trips, metrics["first"], metrics["stop"], timedelta(minutes=1)
    )
    runs = _split_into_tile_runs(distinct_ranges)
    if join_keys:
        trips = trips.join(
            prepare_skew_join_lookup(distinct_ranges.select(*join_keys).distinct()),
            list(join_keys),
            "left_semi",
        )

    tile_indices = F.sequence(F.col("low"), F.col("high") - 1)
    # Spark's size estimate ignores the explode, so hint a sort-merge join to prevent a broadcast.
    tiles = runs.select(
        *range_keys, "salts", "width", F.explode(tile_indices).alias("tile")
    ).hint("merge")
    is_full_tile = F.col("width") != EDGE
    is_out_of_bounds = ~F.col("moment").between(F.col("time_start"), F.col("time_end"))
    signed_count = F.when(is_full_tile, F.col("trip_count")).otherwise(
        -F.col("trip_count")
    )
    range_counts = (
        _count_trips_per_tile(trips, runs, join_keys, group_by, metrics["longest"])
        .join(tiles, [*join_keys, "width", "tile"])
        .filter(is_full_tile | is_out_of_bounds)
        .groupBy(*range_keys, "salts", *group_by)
        .agg(F.sum(signed_count).alias("trip_count"))
        .filter(F.col("trip_count") > 0)
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
    )
    salt = F.pmod(F.xxhash64(*ranges.columns), F.col("salts")).alias("salt")
    salted_ranges = ranges.join(distinct_ranges, range_keys).select(
        *ranges.columns, salt
    )
    return salted_ranges.join(range_counts, [*range_keys, "salt"]).drop("salt", "salts")


def _epoch_microseconds(timestamp_col: str) -> Column:
    seconds = (F.col(timestamp_col) - timestamp_ntz_literal(EPOCH)).cast(
        "decimal(18, 6)"
    )
    return (seconds * 1_000_000).cast("long")


def _merge_overlapping_ranges(ranges: DataFrame, inclusive: bool) -> DataFrame:
    """Merge overlapping or adjacent ranges into disjoint ``[first, stop)`` microsecond intervals."""
    start = _epoch_microseconds("time_start") + int(not inclusive)
    stop = _epoch_microseconds("time_end") + int(inclusive)
    depth_deltas = (
        ranges.filter(start < stop)
        .select(
            F.stack(F.lit(2), start, F.lit(1), stop, F.lit(-1)).alias("instant", "step")
        )
        .groupBy("instant")
        .agg(F.sum("step").alias("step"))
    )
    is_interval_start = F.col("depth") == F.col("step")
    is_interval_end = F.col("depth") == 0
    return (
        OrderedGroups.of(depth_deltas, [], ["instant"])
        .with_running_total("depth", F.col("step"))
        .with_running_total("stretch", is_interval_start.cast("long"))
        .rows()
        .filter(is_interval_start | is_interval_end)
        .groupBy("stretch")
        .agg(F.min("instant").alias("first"), F.max("instant").alias("stop"))
    )


def filter_by_ranges(
    trips: DataFrame, ranges: DataFrame, *, inclusive: bool = True
) -> DataFrame:
    """Keep trips that start within at least one range, including its bounds if ``inclusive``.

    Overlapping ranges are merged first. Each merged interval is then indexed by cells (time bins)
    no longer than the interval, so a cell maps to at most two intervals. Each trip is joined on one
    cell per size in use and can match only once.
    """
    start, stop = F.col("first"), F.col("stop")
    size_class = F.floor((F.length(F.bin(stop - start)) - 1) / CELL_FACTOR_BITS)

    def get_cell_index(epoch_micros: Column) -> Column:
        return F.call_function("shiftright", epoch_micros, F.col("cell_bits"))

    cells, metrics = materialize_with_metrics(
        _merge_overlapping_ranges(ranges, inclusive)
        .withColumn("cell_bits", (size_class * CELL_FACTOR_BITS).cast("int"))
        .withColumn(
            "cell",
            F.explode(F.sequence(get_cell_index(start), get_cell_index(stop - 1))),
        ),
        first=F.min(start),
        stop=F.max(stop),
        sizes=F.collect_set("cell_bits"),
    )
    return (
        _filter_by_epoch_range(trips, metrics["first"], metrics["stop"], MICROSECOND)
        .withColumn("instant", _epoch_microseconds("start_time"))
        .withColumn(
            "cell_bits", F.explode(F.lit(list(metrics["sizes"])).cast("array<int>"))
        )
        .withColumn("cell", get_cell_index(F.col("instant")))
        .join(cells, ["cell_bits", "cell"])
        .filter(F.col("instant").between(start, stop - 1))
        .select(*trips.columns)
    )
