"""Nest route counts into one document per station or user for display on web pages.

Documents have one entry per route rather than per trip, so the number of routes bounds their size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockroutes.operators.counts import rollup_counts, count_routes
from dockroutes.operators.filters import filter_not_null
from dockroutes.operators.stations import with_station_names
from dockroutes.schemas import END, ROUTE, START
from dockroutes.storage.scratch import materialize


def nest_routes(
    route_counts: DataFrame, keys: Sequence[str], array_col: str
) -> DataFrame:
    """Group by ``keys`` and nest the other columns in a route array, highest trip count first."""
    detail_cols = [
        column for column in route_counts.columns if column not in (*keys, *ROUTE)
    ]
    entry = F.struct(
        -F.col("trip_count"), F.struct(*ROUTE, *detail_cols).alias("route")
    )
    routes = F.sort_array(F.collect_list(entry))["route"]
    return route_counts.groupBy(*keys).agg(routes.alias(array_col))


def unnest_routes(documents: DataFrame, array_col: str, rank_col: str) -> DataFrame:
    """Explode ``array_col`` into one row per entry, with its 1-based position in ``rank_col``."""
    keys = [column for column in documents.columns if column != array_col]
    entries = documents.select(*keys, F.posexplode(array_col).alias("place", "entry"))
    return entries.select(
        *keys, "entry.*", (F.col("place") + 1).cast("long").alias(rank_col)
    )


def build_chart_documents(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Build the chart page histograms: destinations per start station and routes per user.

    Bar labels use names from the station registry, falling back to station IDs. Trips are scanned
    once, and station counts are rolled up from the per-user counts.
    """
    start_label = F.coalesce("start_station_name", START)
    end_label = F.coalesce("end_station_name", END)

    def build_bars(
        counts: DataFrame, chart_kind: str, id_col: str, label: Column
    ) -> DataFrame:
        return with_station_names(counts, stations).select(
            F.lit(chart_kind).alias("chart_kind"),
            F.col(id_col).alias("chart_id"),
            *ROUTE,
            label.alias("bar_label"),
            "trip_count",
        )

    user_counts = materialize(count_routes(trips, "user_id"))
    station_bars = build_bars(
        rollup_counts(user_counts, *ROUTE), "station", START, end_label
    )
    route_label = F.concat(start_label, F.lit(" to "), end_label)
    user_bars = build_bars(
        filter_not_null(user_counts, "user_id"), "user", "user_id", route_label
    )
    return nest_routes(
        station_bars.unionByName(user_bars), ["chart_kind", "chart_id"], "bars"
    )
