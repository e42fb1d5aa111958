"""Forecast each station's daily departures."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockroutes.operators.filters import deduplicate_trips
from dockroutes.operators.trends import count_daily_departures
from dockroutes.results import JobResult, finish_job
from dockroutes.schemas import START
from dockroutes.storage.scratch import materialize, materialize_with_metrics

HALF_LIFE_WEEKS = 2
# Prior strength: at this many departures, station and system weekday patterns have equal weight.
PATTERN_PRIOR = 50
BASELINE_WEEKS = 4


def _sum_by_weekday(value: Column) -> Column:
    weekday = F.weekday("trip_date")
    return F.array(
        *(F.zeroifnull(F.sum(F.when(weekday == day, value))) for day in range(7))
    )


def forecast_departures(
    daily_counts: DataFrame, start_date: date, days: int
) -> DataFrame:
    """Forecast departures for ``days`` days from ``start_date``, using only earlier daily counts.

    The forecast is the station's exponentially weighted weekly level times the weekday's share of
    weekly departures. Shares for low-volume stations are shrunk towards the system-wide pattern.
    ``baseline_departures`` is the mean for the same weekday over the last four weeks.
    """
    departures = F.col("departures")
    age_days = F.datediff(F.lit(start_date), "trip_date")
    history = daily_counts.filter(age_days > 0)
    system_counts = history.agg(_sum_by_weekday(departures)).first()[0]
    system_shares = F.lit(
        [count / max(sum(system_counts), 1) for count in system_counts]
    )

    decay = F.lit(0.5 ** (1 / HALF_LIFE_WEEKS))
    # A station first seen recently may be low-volume rather than new, so assume a minimum history.
    history_weeks = F.greatest(F.max(age_days) / 7, F.lit(BASELINE_WEEKS))
    total_weight = (1 - decay**history_weeks) / (1 - decay)
    station_stats = history.groupBy("station_id").agg(
        (F.sum(departures * decay ** F.floor((age_days - 1) / 7)) / total_weight).alias(
            "weekly_level"
        ),
        F.sum(departures).alias("total"),
        _sum_by_weekday(departures).alias("all_weeks"),
        _sum_by_weekday(F.when(age_days <= 7 * BASELINE_WEEKS, departures)).alias(
            "last_weeks"
        ),
    )

    dates = F.sequence(F.lit(start_date), F.date_add(F.lit(start_date), days - 1))
    weekday = F.weekday("forecast_date")
    weekday_share = (
        F.col("all_weeks")[weekday] + PATTERN_PRIOR * system_shares[weekday]
    ) / (F.col("total") + PATTERN_PRIOR)
    return station_stats.withColumn("forecast_date", F.explode(dates)).select(
        "station_id",
        "forecast_date",
        (F.col("weekly_level") * weekday_share).alias("forecast_departures"),
        (F.col("last_weeks")[weekday] / BASELINE_WEEKS).alias("baseline_departures"),
    )


def evaluate_forecast(trips: DataFrame, start_date: date, days: int = 14) -> JobResult:
    """Compare the forecast with actual departures and report the root mean squared error."""
    if days < 1:
        raise ValueError(f"A forecast covers at least one day, not {days}")
    daily_counts = materialize(
        count_daily_departures(deduplicate_trips(trips, START, "start_time"))
    )
    actuals = daily_counts.withColumnsRenamed(
        {"trip_date": "forecast_date", "departures": "actual_departures"}
    )
    join_keys = ["station_id", "forecast_date"]
    comparison = forecast_departures(daily_counts, start_date, days).join(
        actuals, join_keys, "left"
    )

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("actual_departures")) ** 2))

    output, metrics = materialize_with_metrics(
        comparison.fillna(0, ["actual_departures"]),
        error=rmse("forecast_departures"),
        baseline_error=rmse("baseline_departures"),
    )
    output = output.select(*join_keys, "actual_departures", "forecast_departures")
    return finish_job("departure forecast", output, **metrics)
