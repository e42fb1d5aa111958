"""Project a month's route counts onto the next month's station totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockroutes.operators.counts import count_monthly_routes
from dockroutes.schemas import END, ROUTE, START
from dockroutes.storage.scratch import materialize

PASSES_PER_JOB = 4


def _with_target_totals(counts: DataFrame) -> DataFrame:
    """Add the next month's station totals to each route, dropping months with no next month."""
    next_month = counts.withColumn("period_month", F.add_months("period_month", -1))
    matrix = counts.join(
        next_month.select("period_month").distinct(), "period_month", "left_semi"
    )
    for station_col in ROUTE:
        target_col = f"target_{station_col}"
        totals = next_month.groupBy("period_month", station_col).agg(
            F.sum("trip_count").alias(target_col)
        )
        matrix = matrix.join(totals, ["period_month", station_col], "left")
    return matrix


def _apply_scaling_factors(
    matrix: DataFrame, factors: DataFrame, station_col: str
) -> DataFrame:
    joined = matrix.join(factors, ["period_month", station_col])
    return joined.withColumn("value", F.col("value") * F.col("factor")).drop("factor")


def _compute_scaling_factors(matrix: DataFrame, station_col: str) -> DataFrame:
    """Compute the factor that scales each station's routes to its target total; 0 if undefined."""
    factor = F.zeroifnull(F.try_divide(F.max(f"target_{station_col}"), F.sum("value")))
    return matrix.groupBy("period_month", station_col).agg(factor.alias("factor"))


def project_onto_next_month(trips: DataFrame, num_iterations: int = 20) -> DataFrame:
    """Run iterative proportional fitting on every month whose next month has trips.

    Each iteration scales the routes to the next month's departures per station, then to its
    arrivals. A route's value is always its count times one factor for each of its stations, so only
    the factors are updated and the matrix is materialized once. All months are fitted in parallel.
    """
    if num_iterations < 1:
        raise ValueError(f"At least one pass is needed, not {num_iterations}")
    counts = materialize(count_monthly_routes(trips))
    matrix = materialize(_with_target_totals(counts)).withColumn(
        "value", F.col("trip_count")
    )
    start_factors = _compute_scaling_factors(matrix, START)
    for iteration in range(1, num_iterations + 1):
        if iteration % PASSES_PER_JOB == 0 or iteration == num_iterations:
            start_factors = materialize(start_factors)
        scaled_by_start = _apply_scaling_factors(matrix, start_factors, START)
        end_factors = _compute_scaling_factors(scaled_by_start, END)
        start_factors = _compute_scaling_factors(
            _apply_scaling_factors(matrix, end_factors, END), START
        )
    return _apply_scaling_factors(scaled_by_start, end_factors, END).select(
        "period_month",
        *ROUTE,
        F.col("trip_count").alias("base_count"),
        F.col("value").alias("projected_count"),
    )
