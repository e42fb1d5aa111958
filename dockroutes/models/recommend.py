"""Recommend routes that a user has not ridden yet.

A route's score is the user's affinity for its start station times the share of that station's
riders who take the route. The reverse of each ridden route is also scored. Unscored routes rank
last, ordered by overall popularity.

The top-k is exact without scoring every user-route pair: if a user has ridden ``r`` routes in a
ranked list, their top ``k`` new routes are among its first ``r + k``. The number of candidates is
therefore on the order of the number of routes ridden.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockroutes.models.holdout import split_train_test
from dockroutes.operators.counts import count_trips, count_user_routes
from dockroutes.operators.filters import filter_complete_routes
from dockroutes.operators.ranking import (
    first_n_per_group,
    rank_per_station,
    rank_routes,
)
from dockroutes.results import JobResult, finish_job
from dockroutes.schemas import END, ROUTE, START
from dockroutes.storage.scratch import materialize

USER_ROUTE = ["user_id", *ROUTE]
# Fixed share used to score the reverse of a ridden route.
RETURN_ROUTE_SHARE = 0.2
# Smooths a station's rider count, so a low-volume station's only route does not get a share of 1.
QUIET_STATION_PRIOR = 10


def _explode_ranks(n_ridden: Column, top_k: int) -> Column:
    return F.explode(F.sequence(F.lit(1).cast("long"), n_ridden + top_k))


class RouteRecommender:
    """Recommends routes based on each user's ride history and each route's distinct user count."""

    def __init__(self, trips: DataFrame) -> None:
        self.ridden = materialize(count_user_routes(trips))
        rider_counts = materialize(count_trips(self.ridden, *ROUTE))
        station_riders = F.sum("trip_count").over(Window.partitionBy(START))
        self.routes = materialize(
            rank_per_station(
                rank_routes(rider_counts, name="overall_rank"), START, "station_rank"
            )
            .withColumn(
                "share", F.col("trip_count") / (station_riders + QUIET_STATION_PRIOR)
            )
            .drop("trip_count")
        )

    def suggest(self, top_k: int = 5) -> DataFrame:
        """Return each user's ``top_k`` new routes, or all of them if fewer exist."""
        scored = self._from_own_stations(top_k).unionByName(self._ways_back())
        return self._best_new(scored.unionByName(self._most_popular(top_k)), top_k)

    def suggest_most_popular(self, top_k: int = 5) -> DataFrame:
        """Return the popularity baseline: each user's new routes with the most distinct riders."""
        return self._best_new(self._most_popular(top_k), top_k)

    def _from_own_stations(self, top_k: int) -> DataFrame:
        endpoints = F.posexplode(F.array(*ROUTE)).alias("is_end", START)
        user_stations = (
            self.ridden.select("user_id", "trip_count", endpoints)
            .groupBy("user_id", START)
            .agg(
                F.sum(F.sqrt("trip_count").cast("decimal(20,6)")).alias("attachment"),
                F.count_if(F.col("is_end") == 0).alias("ridden"),
            )
        )
        return (
            user_stations.withColumn(
                "station_rank", _explode_ranks(F.col("ridden"), top_k)
            )
            .join(self.routes, [START, "station_rank"])
            .withColumn("score", F.col("attachment") * F.col("share"))
            .select(*USER_ROUTE, "overall_rank", "score")
        )

    def _ways_back(self) -> DataFrame:
        return_routes = self.ridden.withColumns({START: F.col(END), END: F.col(START)})
        score = (RETURN_ROUTE_SHARE * F.sqrt("trip_count")).alias("score")
        return return_routes.join(self.routes, list(ROUTE)).select(
            *USER_ROUTE, "overall_rank", score
        )

    def _most_popular(self, top_k: int) -> DataFrame:
        users = self.ridden.groupBy("user_id").agg(F.count("*").alias("ridden"))
        return (
            users.withColumn("overall_rank", _explode_ranks(F.col("ridden"), top_k))
            .join(self.routes, "overall_rank")
            .select(*USER_ROUTE, "overall_rank", F.lit(0.0).alias("score"))
        )

    def _best_new(self, candidates: DataFrame, top_k: int) -> DataFrame:
        # Ridden routes are unioned in with a null rank, which marks their groups for exclusion.
        new_routes = (
            candidates.unionByName(
                self.ridden.select(*USER_ROUTE), allowMissingColumns=True
            )
            .groupBy(*USER_ROUTE)
            .agg(
                F.max("score").alias("score"),
                F.min("overall_rank").alias("overall_rank"),
                F.bool_and(F.col("overall_rank").isNotNull()).alias("is_new"),
            )
            .filter("is_new")
        )
        sort_keys = [F.desc("score"), F.col("overall_rank")]
        top_routes = first_n_per_group(
            new_routes, ["user_id"], sort_keys, top_k, "suggestion_no"
        )
        return top_routes.select("user_id", "suggestion_no", *ROUTE)


def evaluate_suggestions(
    trips: DataFrame, training_end: datetime, top_k: int = 5
) -> JobResult:
    """Train on trips before ``training_end`` and count users who later rode a suggested route."""
    train, test = split_train_test(
        filter_complete_routes(trips, "user_id"), training_end
    )
    recommender = RouteRecommender(train)
    suggestions = materialize(recommender.suggest(top_k))
    test_routes = test.select(*USER_ROUTE).distinct()

    def count_hits(suggested: DataFrame) -> int:
        matched = suggested.join(test_routes, USER_ROUTE, "left_semi")
        return matched.select("user_id").distinct().count()

    baseline = recommender.suggest_most_popular(top_k)
    metrics = {"hits": count_hits(suggestions), "baseline_hits": count_hits(baseline)}
    return finish_job("route suggestions", suggestions, **metrics)
