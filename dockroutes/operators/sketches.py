"""Approximate aggregations using bounded-size sketches and sampling to reduce shuffle cost."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockroutes.functions.times import month_of
from dockroutes.operators.durations import filter_by_min_duration
from dockroutes.operators.filters import (
    filter_not_null,
    deduplicate_trips,
    filter_complete_routes,
)
from dockroutes.schemas import END, ROUTE, START

# 2^13 registers: a standard error of about 1.2% in at most 8 KiB.
RIDER_SKETCH_BITS = 13
# Each route has 2^16 HyperLogLog registers; only the non-empty ones are stored.
ROUTE_REGISTER_BITS = 16
# Limits the quantile rank error to 0.1% of the row count.
QUANTILE_ACCURACY = 1000
# A frequent-items sketch tracking m items over N rows has a count error of at most this times N/m.
FREQUENT_ITEMS_ERROR = 3.5
SKETCH_MERGE_GROUPS = 256
SAMPLE_RESOLUTION = 2**32


def _build_rider_sketch() -> Column:
    # Hash the id first: the sketch ignores empty strings, which are valid user ids.
    user_hash = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    return F.hll_sketch_agg(user_hash, RIDER_SKETCH_BITS)


def estimate_route_riders(trips: DataFrame) -> DataFrame:
    """Return each route's exact ``trip_count`` and approximate distinct user count.

    The estimate depends only on HyperLogLog registers, so duplicates and row order do not affect
    it. Each non-empty register is one row, so a route needs no more register rows than it has users.
    """
    num_registers = 2**ROUTE_REGISTER_BITS
    rank_bits = 62 - ROUTE_REGISTER_BITS
    user_hash = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    registers = (
        filter_complete_routes(trips)
        .groupBy(*ROUTE, F.pmod(user_hash, F.lit(num_registers)))
        .agg(
            F.count("*").alias("trip_count"),
            F.min(F.shiftrightunsigned(user_hash, 64 - rank_bits)).alias("least"),
            (F.min(user_hash) != F.max(user_hash)).alias("is_shared"),
        )
    )
    # Scale each register's 2^-rank to an integer to avoid order-dependent rounding in the sum.
    scaled_weight = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin("least")) - 1
    )
    num_empty = num_registers - F.count("least")
    raw_estimate = (
        num_registers**2
        / (2 * math.log(2))
        / (num_empty + F.sum(scaled_weight) / 2**rank_bits)
    )
    estimate = F.when(
        num_empty > num_registers / 100,
        -num_registers * F.log(num_empty / num_registers),
    ).otherwise(raw_estimate)
    lower_bound = F.count("least") + F.count_if("is_shared")
    return registers.groupBy(*ROUTE).agg(
        F.sum("trip_count").alias("trip_count"),
        F.greatest(F.round(estimate).cast("long"), lower_bound).alias("user_estimate"),
    )


def build_monthly_rider_summaries(trips: DataFrame) -> DataFrame:
    """Count known users' trips and build a mergeable user sketch per start station and month."""
    return (
        filter_not_null(trips, "user_id", "start_time", START)
        .groupBy(START, month_of(F.col("start_time")).alias("period_month"))
        .agg(F.count("*").alias("trip_count"), _build_rider_sketch().alias("riders"))
    )


def estimate_quarterly_riders(summaries: DataFrame) -> DataFrame:
    """Merge monthly summaries into quarters. A user seen in several months counts once."""
    return summaries.groupBy(
        START, F.trunc("period_month", "quarter").alias("quarter_start")
    ).agg(
        F.count("*").alias("month_count"),
        F.sum("trip_count").alias("trip_count"),
        F.hll_sketch_estimate(F.hll_union_agg("riders")).alias("user_estimate"),
    )


def estimate_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of trip duration per start station."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "seconds", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    station_stats = (
        filter_by_min_duration(filter_not_null(trips, START))
        .groupBy(START)
        .agg(F.count("*").alias("trip_count"), quantiles.alias("quantiles"))
    )
    quantile_cols = [
        F.col("quantiles")[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)
    ]
    return station_stats.select(START, "trip_count", *quantile_cols)


def estimate_heavy_routes(trips: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy-hitter routes in a single pass.

    The result includes every route with at least ``share`` of all trips and none with less than
    half of that. The frequent-items sketch is sized for an error of at most ``share / 4``, so a
    threshold of ``0.75 * share`` satisfies both guarantees. Sketches are merged in two stages so
    that no task receives one from every input split.
    """
    if not 0 < share <= 1:
        raise ValueError(f"A share must be above 0 and at most 1, not {share}")
    max_items_tracked = math.ceil(4 * FREQUENT_ITEMS_ERROR / share)
    k = math.ceil(2 / share)
    # A length prefix makes the composite key unambiguous whatever characters the ids contain.
    encoded_route = F.concat(F.length(START).cast("string"), F.lit(":"), *ROUTE).alias(
        "route"
    )
    merged = (
        filter_complete_routes(trips)
        .select(
            encoded_route,
            (F.spark_partition_id() % SKETCH_MERGE_GROUPS).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            F.count("*").alias("trips"),
            F.expr(f"approx_top_k_accumulate(route, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        # Without a grouping key, Spark's sketch merge fails on empty partitions.
        .groupBy(F.lit("all").alias("merger"))
        .agg(
            F.sum("trips").alias("trips"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    candidates = merged.select(
        "trips", F.inline(F.expr(f"approx_top_k_estimate(sketch, {k})"))
    )
    parts = F.split("item", ":", 2)
    start_length = parts[0].cast("int")
    station_ids = parts[1]
    return candidates.filter(F.col("count") >= 0.75 * share * F.col("trips")).select(
        F.left(station_ids, start_length).alias(START),
        F.substr(station_ids, start_length + 1).alias(END),
        F.col("count").alias("trip_estimate"),
    )


def estimate_arrivals(
    trips: DataFrame, sampling_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate trips per end station by sampling about one in ``sampling_factor`` trips.

    Sampling uses a hash of the trip id, so it is independent of partitioning and row order, and
    only the sample needs to be deduplicated.
    """
    trip_hash = F.shiftrightunsigned(F.xxhash64("trip_id", F.lit(seed)), 32)
    sampled = filter_not_null(trips, END).filter(
        trip_hash < SAMPLE_RESOLUTION / sampling_factor
    )
    counts = (
        deduplicate_trips(sampled, END)
        .groupBy(END)
        .agg(F.count("*").alias("sample_count"))
    )
    return counts.withColumn("trip_estimate", F.col("sample_count") * sampling_factor)
