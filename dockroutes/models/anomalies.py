"""Score anomalous trips that suggest dock faults or misuse and would distort trip counts.

Three surprisal scores, each roughly a negative log-likelihood, are estimated from the trips: how
far the duration deviates from the prediction for the route and user, how rare the start hour is for
the user, and how rare the destination is for the start station. Records that cannot be valid rides,
such as a board that is immediately re-docked, receive an additional fixed penalty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockroutes.models.duration import (
    LONGEST_RIDE,
    MEDIAN_ACCURACY,
    SHORTEST_RIDE,
    DurationModel,
    get_plausible_rides,
)
from dockroutes.operators.counts import rollup_counts, count_routes, count_trips
from dockroutes.operators.durations import ride_seconds
from dockroutes.operators.filters import (
    filter_not_null,
    deduplicate_trips,
    filter_complete_routes,
)
from dockroutes.schemas import END, ROUTE, START
from dockroutes.storage.scratch import materialize

ANOMALY_THRESHOLD = 10.0
FAULT_PENALTY = ANOMALY_THRESHOLD
MAX_SPEED_KMH = 60
MAX_RENTAL_SECONDS = 24 * 3600
# Prior strength: at this many trips, a user's hourly distribution weighs as much as the global one.
HOUR_PRIOR = 10
# A rare destination is weak evidence, since most riders occasionally choose one.
ROUTE_WEIGHT = 0.5
# Scale factor from median absolute deviation to standard deviation, and a positive floor for it.
MAD_TO_SIGMA, LEAST_SPREAD = 1.4826, 0.05
# Degrees of freedom of the Student's t-distribution assumed for log durations.
TAIL_DEGREES_OF_FREEDOM = 4


def _with_lookup(
    rides: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    return rides.join(materialize(lookup), list(join_keys), "left")


def _log_ratio() -> Column:
    return F.log(
        F.when(F.col("seconds") > 0, F.col("seconds") / F.col("predicted_seconds"))
    )


def _compute_duration_spreads(rides: DataFrame) -> DataFrame:
    """Estimate a robust standard deviation of the log-duration residuals of plausible rides.

    Round trips are estimated separately because they have no distance.
    """
    mad = F.percentile_approx(F.abs(_log_ratio()), 0.5, MEDIAN_ACCURACY)
    spread = F.greatest(MAD_TO_SIGMA * mad, F.lit(LEAST_SPREAD))
    plausible_rides = rides.filter(
        F.col("seconds").between(SHORTEST_RIDE, LONGEST_RIDE)
    )
    return plausible_rides.groupBy("is_round_trip").agg(spread.alias("spread"))


def _compute_hour_surprisal(rides: DataFrame) -> DataFrame:
    """Compute surprisal per rider and hour. The collect and each window cover at most 24 rows."""
    counts = materialize(count_trips(rides, "rider", "hour"))
    hourly_totals = dict(rollup_counts(counts, "hour").collect())
    prior = F.lit(
        [
            hourly_totals.get(hour, 0) / max(sum(hourly_totals.values()), 1)
            for hour in range(24)
        ]
    )
    rider_total = F.sum("trip_count").over(Window.partitionBy("rider"))
    probability = (F.col("trip_count") - 1 + HOUR_PRIOR * prior[F.col("hour")]) / (
        rider_total - 1 + HOUR_PRIOR
    )
    surprisal = F.greatest(-F.log(24 * probability), F.lit(0.0))
    return counts.select("rider", "hour", surprisal.alias("hour_surprise"))


def _compute_route_surprisal(rides: DataFrame) -> DataFrame:
    """Compute each route's surprisal relative to the most frequent route from its start station."""
    count = F.col("trip_count")
    surprisal = ROUTE_WEIGHT * F.log(
        F.max(count).over(Window.partitionBy(START)) / count
    )
    return count_routes(rides).select(*ROUTE, surprisal.alias("route_surprise"))


def _find_duplicate_rides(rides: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find rides recorded under multiple trip ids, taking the lowest id as the original."""
    return (
        filter_not_null(rides, *keys)
        .groupBy(*keys)
        .agg(F.min("trip_id").alias("original_id"), F.count("*").alias("records"))
        .filter(F.col("records") > 1)
    )


def score_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Score every trip eligible for reporting, meaning it has a start time and both stations.

    Returns one row per trip. ``score`` is the sum of the three surprisals and any fault penalty,
    ``reason`` names the fault or else the largest surprisal, and ``is_unusual`` flags trips for
    review.
    """
    deduplicated = deduplicate_trips(
        filter_complete_routes(trips, "start_time"),
        "user_id",
        "board_id",
        "start_time",
        "end_time",
        *ROUTE,
    )
    model = DurationModel.fit(get_plausible_rides(trips), stations)
    rides = materialize(model.predict(deduplicated)).withColumns(
        {
            "seconds": ride_seconds(),
            "hour": F.hour("start_time"),
            "is_round_trip": F.col(START) == F.col(END),
            # A struct makes the join key null-safe, so all guests are scored as a single rider.
            "rider": F.struct("user_id"),
        }
    )
    ride_keys = ["board_id", "start_time", *ROUTE]
    # Broadcast the spreads, which have at most two rows.
    enriched = rides.join(
        F.broadcast(_compute_duration_spreads(rides)), "is_round_trip", "left"
    )
    enriched = _with_lookup(enriched, _compute_hour_surprisal(rides), ["rider", "hour"])
    enriched = _with_lookup(enriched, _compute_route_surprisal(rides), ROUTE)
    enriched = _with_lookup(
        enriched, _find_duplicate_rides(rides, ride_keys), ride_keys
    )

    seconds = F.col("seconds")
    z_score = _log_ratio() / F.col("spread")
    duration_surprisal = (
        (TAIL_DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log1p(z_score**2 / TAIL_DEGREES_OF_FREEDOM)
    )
    fault = (
        F.when(seconds < 0, "ends_before_start")
        .when(seconds == 0, "takes_no_time")
        .when(F.col("is_round_trip") & (seconds < SHORTEST_RIDE), "false_start")
        .when(seconds > MAX_RENTAL_SECONDS, "kept_too_long")
        .when(F.col("km") * 3600 > MAX_SPEED_KMH * seconds, "impossible_speed")
        .when(F.col("trip_id") > F.col("original_id"), "recorded_twice")
    )
    features = ("duration", "hour", "route")
    surprisals = [F.col(f"{feature}_surprise") for feature in features]
    max_surprisal = F.greatest(
        *(
            F.struct(surprisal.alias("size"), F.lit(f"odd_{feature}").alias("name"))
            for feature, surprisal in zip(features, surprisals)
        )
    )
    score = sum(surprisals, F.when(fault.isNull(), 0.0).otherwise(FAULT_PENALTY))
    return enriched.withColumn(
        "duration_surprise", F.zeroifnull(duration_surprisal)
    ).select(
        "trip_id",
        "user_id",
        "start_time",
        *ROUTE,
        "seconds",
        F.col("predicted_seconds").alias("expected_seconds"),
        *surprisals,
        score.alias("score"),
        F.coalesce(fault, max_surprisal["name"]).alias("reason"),
        (score >= ANOMALY_THRESHOLD).alias("is_unusual"),
    )
