"""Predict ride duration, including for routes not seen in training."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockroutes.models.holdout import split_train_test
from dockroutes.operators.durations import (
    compute_route_duration_stats,
    filter_by_min_duration,
)
from dockroutes.operators.filters import (
    filter_not_null,
    deduplicate_trips,
    filter_complete_routes,
)
from dockroutes.operators.stations import with_distance
from dockroutes.results import JobResult, finish_job
from dockroutes.schemas import END, ROUTE, START
from dockroutes.storage.scratch import materialize, materialize_with_metrics

SHORTEST_RIDE, LONGEST_RIDE = 60, 7200
DEFAULT_DURATION_SECONDS = 600
MEDIAN_ACCURACY = 1000
BANDS_PER_LOG_KM = 8

# Grouping keys and prior strength of each effect, in fitting order. The prior strength is the ride
# count at which an effect is shrunk to half its observed size.
EFFECTS = ((("distance_band",), 0), (("user_id",), 3), (ROUTE, 2))


def get_plausible_rides(trips: DataFrame) -> DataFrame:
    """Return deduplicated trips with both stations and ``seconds`` from one minute to two hours."""
    rides = filter_by_min_duration(filter_complete_routes(trips), SHORTEST_RIDE).filter(
        F.col("seconds") <= LONGEST_RIDE
    )
    return deduplicate_trips(
        rides, "user_id", "start_time", "end_time", *ROUTE, "seconds"
    )


def _median(value: Column | str) -> Column:
    return F.percentile_approx(value, 0.5, MEDIAN_ACCURACY)


def _with_distance_band(rides: DataFrame, stations: DataFrame) -> DataFrame:
    band = F.floor(BANDS_PER_LOG_KM * F.log(F.col("km") + 0.1)).cast("string")
    label = F.coalesce(
        F.when(F.col(START) == F.col(END), "round trip"), band, F.lit("unknown")
    )
    return with_distance(rides, stations).withColumn("distance_band", label)


def _with_effect(rides: DataFrame, effect: DataFrame) -> DataFrame:
    join_keys = [name for name in effect.columns if name != "effect"]
    adjusted = F.col("log_expected") + F.zeroifnull("effect")
    return (
        rides.join(effect, join_keys, "left")
        .withColumn("log_expected", adjusted)
        .drop("effect")
    )


@dataclass(frozen=True)
class DurationModel:
    """Models duration as the global median multiplied by distance, user and route factors.

    Each factor is the median residual after applying the previous ones, shrunk towards 1 for small
    samples. Medians minimize absolute error and are robust to outliers such as forgotten boards.
    """

    stations: DataFrame
    median_seconds: float
    effects: Sequence[DataFrame]

    @classmethod
    def fit(cls, rides: DataFrame, stations: DataFrame) -> DurationModel:
        """Fit the model on the output of :func:`get_plausible_rides`."""
        banded = _with_distance_band(rides, stations)
        rides = materialize(
            banded.select("user_id", *ROUTE, "distance_band", "seconds")
        )
        median = float(
            rides.agg(_median("seconds")).first()[0] or DEFAULT_DURATION_SECONDS
        )
        rides = rides.withColumn("log_expected", F.lit(math.log(median)))
        median_residual = _median(F.log("seconds") - F.col("log_expected"))
        n_rides = F.count("*")
        effects = []
        for keys, prior_strength in EFFECTS:
            effect = (median_residual * n_rides / (n_rides + prior_strength)).alias(
                "effect"
            )
            effects.append(
                materialize(filter_not_null(rides, *keys).groupBy(*keys).agg(effect))
            )
            rides = _with_effect(rides, effects[-1])
        return cls(stations, median, effects)

    def predict(self, rides: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` and the route's ``km`` based on the user and station ids."""
        enriched = _with_distance_band(rides, self.stations)
        enriched = enriched.withColumn(
            "log_expected", F.lit(math.log(self.median_seconds))
        )
        for effect in self.effects:
            enriched = _with_effect(enriched, effect)
        return enriched.select(
            *rides.columns, "km", F.exp("log_expected").alias("predicted_seconds")
        )


def evaluate_durations(
    trips: DataFrame, stations: DataFrame, training_end: datetime
) -> JobResult:
    """Train on rides before ``training_end``, predict the rest, and report mean absolute error.

    The baseline predicts the route's median, or the global median for an unseen route.
    """
    train, test = split_train_test(
        materialize(get_plausible_rides(trips)), training_end
    )
    model = DurationModel.fit(train, stations)
    medians = materialize(
        compute_route_duration_stats(train).select(*ROUTE, "median_seconds")
    )

    def mae(prediction: Column) -> Column:
        return F.avg(F.abs(prediction - F.col("seconds")))

    predictions, metrics = materialize_with_metrics(
        model.predict(test).join(medians, list(ROUTE), "left"),
        mean_error=mae(F.col("predicted_seconds")),
        baseline_mean_error=mae(
            F.ifnull("median_seconds", F.lit(model.median_seconds))
        ),
    )
    actual = F.col("seconds").alias("actual_seconds")
    output = predictions.select("trip_id", actual, "predicted_seconds")
    return finish_job("duration prediction", output, **metrics)
