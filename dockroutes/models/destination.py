"""Predict a trip's destination at pick-up time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockroutes.functions.times import is_weekend
from dockroutes.models.holdout import split_train_test
from dockroutes.operators.counts import rollup_counts, count_routes
from dockroutes.operators.filters import (
    filter_not_null,
    deduplicate_trips,
    filter_complete_routes,
)
from dockroutes.operators.ranking import count_desc_sort_keys, sort_by_count
from dockroutes.results import JobResult, finish_job
from dockroutes.schemas import END, ROUTE, START
from dockroutes.storage.scratch import materialize, materialize_with_metrics

# Feature sets available at pick-up time, from most to least specific.
CONTEXTS = {
    "by_habit": ("user_id", START, "day_part"),
    "by_user": ("user_id", START),
    "by_station": (START,),
}


def _day_part() -> Column:
    start_time = F.col("start_time")
    return (
        F.when(is_weekend(start_time), "weekend")
        .when(F.hour(start_time).between(6, 9), "morning")
        .when(F.hour(start_time).between(10, 15), "midday")
        .when(F.hour(start_time).between(16, 19), "evening")
        .otherwise("night")
        .alias("day_part")
    )


def _get_most_frequent_destinations(
    counts: DataFrame, context_cols: Sequence[str], output_col: str
) -> DataFrame:
    # Add 1 to the denominator to lower the confidence of contexts with few observations.
    confidence = F.max("trip_count") / (F.sum("trip_count") + 1)
    station = F.min(F.struct(*count_desc_sort_keys([END])))[END]
    prediction = F.struct(confidence.alias("confidence"), station.alias("station"))
    destination_counts = rollup_counts(
        filter_not_null(counts, *context_cols), *context_cols, END
    )
    return destination_counts.groupBy(*context_cols).agg(prediction.alias(output_col))


@dataclass(frozen=True)
class DestinationModel:
    """Predicts the most frequent destination of a trip's highest-confidence context."""

    guesses: Mapping[str, DataFrame]
    busiest_destination: str | None

    @classmethod
    def fit(cls, trips: DataFrame) -> DestinationModel:
        """Fit the model on trips that are already deduplicated."""
        counts = materialize(count_routes(trips, "user_id", _day_part()))
        lookups = {
            name: materialize(
                _get_most_frequent_destinations(counts, context_cols, name)
            )
            for name, context_cols in CONTEXTS.items()
        }
        busiest = sort_by_count(rollup_counts(counts, END), [END]).first()
        return cls(lookups, busiest[END] if busiest else None)

    def predict(self, pickups: DataFrame) -> DataFrame:
        """Add ``predicted_station_id`` based on ``user_id``, start station and ``start_time``.

        Also adds ``baseline_station_id``: the user's most frequent destination from the start
        station, falling back to the most frequent one from that station across all users.
        """
        enriched = pickups.select("*", _day_part())
        for name, context_cols in CONTEXTS.items():
            enriched = enriched.join(self.guesses[name], list(context_cols), "left")
        fallback = F.lit(self.busiest_destination).cast("string")
        return enriched.select(
            *pickups.columns,
            F.coalesce(F.greatest(*CONTEXTS)["station"], fallback).alias(
                "predicted_station_id"
            ),
            F.coalesce("by_user.station", "by_station.station").alias(
                "baseline_station_id"
            ),
        )


def evaluate_destinations(trips: DataFrame, training_end: datetime) -> JobResult:
    """Train on trips before ``training_end``, predict the rest, and report accuracy."""
    rides = deduplicate_trips(
        filter_complete_routes(trips), "user_id", "start_time", *ROUTE
    )
    train, test = split_train_test(rides, training_end)

    def accuracy(prediction_col: str) -> Column:
        return F.avg(F.col(prediction_col).eqNullSafe(F.col(END)).cast("int"))

    predictions, metrics = materialize_with_metrics(
        DestinationModel.fit(train).predict(test),
        accuracy=accuracy("predicted_station_id"),
        baseline_accuracy=accuracy("baseline_station_id"),
    )
    output = predictions.select("trip_id", END, "predicted_station_id")
    return finish_job("destination prediction", output, **metrics)
