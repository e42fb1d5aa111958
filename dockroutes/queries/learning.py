"""Queries that train a model on the trips and return its output; evaluation metrics are logged."""

from pyspark.sql import DataFrame, SparkSession

from dockroutes.models.anomalies import score_trips
from dockroutes.models.destination import evaluate_destinations
from dockroutes.models.duration import evaluate_durations
from dockroutes.models.forecast import evaluate_forecast
from dockroutes.models.profiles import cluster_stations
from dockroutes.models.recommend import evaluate_suggestions
from dockroutes.queries.standard import FORECAST_START, TRAINING_END
from dockroutes.sources.tables import load_table


def predict_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual end station of each trip after the training period."""
    return evaluate_destinations(
        load_table(spark, data_dir, "trips"), TRAINING_END
    ).rows


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual duration of each trip after the training period."""
    tables = (load_table(spark, data_dir, name) for name in ("trips", "stations"))
    return evaluate_durations(*tables, TRAINING_END).rows


def forecast_station_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's forecast and actual daily departures over a two-week horizon."""
    return evaluate_forecast(load_table(spark, data_dir, "trips"), FORECAST_START).rows


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their hourly departure profiles."""
    return cluster_stations(load_table(spark, data_dir, "trips"))


def recommend_user_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five routes per user, excluding those they rode in the training period."""
    return evaluate_suggestions(load_table(spark, data_dir, "trips"), TRAINING_END).rows


def unusual_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and reason per trip to flag possible dock faults or misuse."""
    return score_trips(
        *(load_table(spark, data_dir, name) for name in ("trips", "stations"))
    )
