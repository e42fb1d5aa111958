"""Queries on station names, adjacency, similarity and demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockroutes.operators.counts import destinations_by_station
from dockroutes.operators.flows import compute_net_flow
from dockroutes.operators.similarity import find_most_similar_stations
from dockroutes.operators.stations import (
    get_current_station_names,
    build_station_name_history,
)
from dockroutes.operators.trends import detect_demand_spikes
from dockroutes.queries.standard import (
    ALL_ROUTE_COUNTS_SQL,
    CURRENT_NAMES_SQL,
    NAME_MENTIONS_SQL,
)
from dockroutes.schemas import START
from dockroutes.sources.tables import load_table


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup from station id to current name, using the names recorded on trips."""
    return get_current_station_names(load_table(spark, data_dir, "trips"))


STATION_DIRECTORY_SQL = f"""
SELECT * FROM {CURRENT_NAMES_SQL} JOIN (
    SELECT station_id, count(DISTINCT station_name) AS name_count
    FROM {NAME_MENTIONS_SQL} GROUP BY ALL
) USING (station_id)
"""


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of station names for point-in-time reporting."""
    return build_station_name_history(load_table(spark, data_dir, "trips"))


STATION_NAME_HISTORY_SQL = f"""
WITH votes AS (
    SELECT station_id, station_name, start_time::DATE AS valid_from, count(*) AS mentions
    FROM {NAME_MENTIONS_SQL} WHERE start_time IS NOT NULL GROUP BY ALL
), daily AS (
    SELECT * FROM votes QUALIFY row_number() OVER (
        PARTITION BY station_id, valid_from ORDER BY mentions DESC, station_name DESC
    ) = 1
), changes AS (
    SELECT * FROM daily QUALIFY station_name
        IS DISTINCT FROM lag(station_name) OVER (PARTITION BY station_id ORDER BY valid_from)
)
SELECT station_id, row_number() OVER by_date AS version_no, station_name, valid_from,
    lead(valid_from) OVER by_date AS valid_to
FROM changes WINDOW by_date AS (PARTITION BY station_id ORDER BY valid_from)
"""


def station_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start station's distinct destination count and comma-separated adjacency list."""
    return destinations_by_station(load_table(spark, data_dir, "trips")).select(
        START,
        F.size("destinations").cast("long").alias("destination_count"),
        F.array_join("destinations", ",").alias("destinations"),
    )


STATION_ADJACENCY_SQL = f"""
SELECT start_station_id, count(*) AS destination_count,
    string_agg(end_station_id, ',' ORDER BY end_station_id) AS destinations
FROM {ALL_ROUTE_COUNTS_SQL} GROUP BY ALL
"""


def similar_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each start station's top five matches by cosine similarity of destination counts."""
    return find_most_similar_stations(load_table(spark, data_dir, "trips"))


SIMILAR_STATIONS_SQL = f"""
WITH vectors AS (
    SELECT start_station_id, end_station_id,
        trip_count / sqrt(sum(trip_count * trip_count) OVER (PARTITION BY start_station_id)) AS unit
    FROM {ALL_ROUTE_COUNTS_SQL}
), cosines AS (
    SELECT a.start_station_id AS station_id, b.start_station_id AS similar_station_id,
        sum(a.unit * b.unit) AS similarity
    FROM vectors a JOIN vectors b USING (end_station_id)
    WHERE a.start_station_id <> b.start_station_id GROUP BY ALL
)
SELECT station_id,
    row_number() OVER (
        PARTITION BY station_id ORDER BY round(similarity, 9) DESC, similar_station_id
    ) AS similar_rank,
    similar_station_id, similarity
FROM cosines QUALIFY similar_rank <= 5
"""


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly departures, arrivals and the running balance of boards per station."""
    return compute_net_flow(load_table(spark, data_dir, "trips"))


STATION_NET_FLOW_SQL = """
WITH rides AS (SELECT DISTINCT * FROM trips), movements AS (
    SELECT start_station_id AS station_id, start_time AS moment, -1 AS boards FROM rides
    UNION ALL SELECT end_station_id, end_time, 1 FROM rides
), hourly AS (
    SELECT station_id, date_trunc('hour', moment) AS hour_start,
        count(*) FILTER (boards < 0) AS departures, count(*) FILTER (boards > 0) AS arrivals
    FROM movements WHERE station_id IS NOT NULL AND moment IS NOT NULL GROUP BY ALL
)
SELECT *,
    sum(arrivals - departures) OVER (PARTITION BY station_id ORDER BY hour_start)::BIGINT AS balance
FROM hourly
"""


def station_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a station's departures far exceed its baseline for that day of the week."""
    return detect_demand_spikes(load_table(spark, data_dir, "trips"))


STATION_DEMAND_SPIKES_SQL = """
WITH daily AS (
    SELECT start_station_id AS station_id, start_time::DATE AS trip_date, count(*) AS departures
    FROM trips WHERE start_station_id IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT d.*, coalesce(sum(p.departures), 0) / 4 AS usual_departures
    FROM daily d LEFT JOIN daily p
        ON p.station_id = d.station_id AND d.trip_date - p.trip_date IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT * FROM compared
WHERE departures >= 5 AND departures >= 3 * usual_departures
    AND trip_date >= (SELECT min(trip_date) + 28 FROM daily)
"""
