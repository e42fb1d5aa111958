"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from dockroutes.operators import sketches
from dockroutes.plans.upkeep import store_rider_summaries
from dockroutes.sources.tables import load_table, get_table_path
from dockroutes.storage.scratch import new_scratch_path


def approx_route_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per route to distinguish broad popularity from repeat use."""
    return sketches.estimate_route_riders(load_table(spark, data_dir, "trips"))


def approx_station_riders_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per start station and quarter from stored monthly sketches."""
    job_result = store_rider_summaries(
        spark, get_table_path(data_dir, "trips"), new_scratch_path(spark)
    )
    return sketches.estimate_quarterly_riders(job_result.rows)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of trip duration for each start station."""
    return sketches.estimate_duration_quantiles(load_table(spark, data_dir, "trips"))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes (at least 0.2% of all trips) without counting every route."""
    return sketches.estimate_heavy_routes(load_table(spark, data_dir, "trips"))


def sampled_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrivals per station from a deterministic 10% sample of trips."""
    return sketches.estimate_arrivals(load_table(spark, data_dir, "trips"))
