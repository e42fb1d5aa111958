"""Graph queries on the network of stations and routes."""

from pyspark.sql import DataFrame, SparkSession

from dockroutes.graph import balancing, communities, components, pagerank, paths
from dockroutes.queries.standard import ALL_ROUTE_COUNTS_SQL, MAIN_STATION
from dockroutes.sources.tables import load_table

NETWORK_SQL = f"""
edges AS (
    SELECT start_station_id AS a, end_station_id AS b, trip_count FROM {ALL_ROUTE_COUNTS_SQL}
), nodes AS (SELECT a AS station_id FROM edges UNION SELECT b FROM edges)
"""


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's PageRank in the route graph, to show where boards tend to end up."""
    return pagerank.pagerank(load_table(spark, data_dir, "trips"))


def station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the service areas: the weakly connected components of the route graph."""
    return components.find_service_areas(load_table(spark, data_dir, "trips"))


STATION_COMPONENTS_SQL = f"""
WITH RECURSIVE {NETWORK_SQL}, links AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
linked AS (
    SELECT station_id, station_id AS other FROM nodes
    UNION SELECT station_id, b FROM linked JOIN links ON a = other
), members AS (SELECT station_id, min(other) AS component_id FROM linked GROUP BY ALL)
SELECT station_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size,
    component_trips
FROM members JOIN (
    SELECT component_id, sum(trip_count)::BIGINT AS component_trips
    FROM edges JOIN members ON station_id = a GROUP BY ALL
) USING (component_id)
"""


def station_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components and count the trips into and out of each."""
    return components.find_circulation_groups(load_table(spark, data_dir, "trips"))


STATION_STRONG_COMPONENTS_SQL = f"""
WITH RECURSIVE {NETWORK_SQL}, reached AS (
    SELECT station_id, station_id AS other FROM nodes
    UNION SELECT station_id, b FROM reached JOIN edges ON a = other
), members AS (
    SELECT station_id, min(other) AS group_id
    FROM (SELECT * FROM reached INTERSECT SELECT other, station_id FROM reached) GROUP BY ALL
), crossing AS (
    SELECT s.group_id AS exits, e.group_id AS enters, trip_count
    FROM edges JOIN members s ON s.station_id = a JOIN members e ON e.station_id = b
    WHERE s.group_id <> e.group_id
)
SELECT station_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    (SELECT coalesce(sum(trip_count), 0)::BIGINT FROM crossing WHERE exits = group_id) AS trips_out,
    (SELECT coalesce(sum(trip_count), 0)::BIGINT FROM crossing WHERE enters = group_id) AS trips_in
FROM members
"""


def top_route_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's reachability and hop counts along top-ten routes."""
    return paths.compute_top_route_reachability(load_table(spark, data_dir, "trips"))


def fastest_route_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest paths from the main station, weighted by typical trip duration."""
    return paths.find_fastest_paths(load_table(spark, data_dir, "trips"), MAIN_STATION)


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station communities: riding zones within which most trips stay."""
    return communities.detect_riding_zones(load_table(spark, data_dir, "trips"))


def route_matrix_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each month's route counts onto the next month's station totals."""
    return balancing.project_onto_next_month(load_table(spark, data_dir, "trips"))
