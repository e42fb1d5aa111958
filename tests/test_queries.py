"""Check that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from dockroutes.queries.catalog import QUERIES, get_reference_sql
from dockroutes.schemas import INPUT_SCHEMAS
from dockroutes.session import overridden
from tests.awkward_data import EdgeCaseDataGenerator
from tests.support import assert_matches_sql, data_dir, write_table

WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
ORDER_DEPENDENT_QUERIES = [
    "board_relocations",
    "pair_dock_events",
    "peak_concurrent_trips",
    "period_reports_run",
    "route_counts",
    "route_rank_changes",
    "unmatched_dock_events",
    "user_journeys",
]
MAIN_REPORTS = [
    "arrivals_in_range",
    "start_station_report",
    "end_station_report",
    "top_routes_overall",
    "user_routes_report",
    "commuter_routes",
]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return EdgeCaseDataGenerator(seed=1, size=1500).write(
        tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_SCHEMAS:
        write_table(data_dir, table, [])
    return str(data_dir)


def assert_query_matches_sql(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql_on_edge_cases(spark, awkward_dir, name):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", ORDER_DEPENDENT_QUERIES)
def test_slicing_large_groups_preserves_results(
    spark, sliced_groups, awkward_dir, name
):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", MAIN_REPORTS)
def test_report_matches_reference_sql_on_sample_tables(spark, name):
    assert_query_matches_sql(spark, name, data_dir("sf0.01"))


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []


@pytest.mark.thorough
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql_on_sample_tables(spark, name, scale):
    assert_query_matches_sql(spark, name, data_dir(scale))


@pytest.mark.thorough
@pytest.mark.parametrize("name", WITH_SQL)
def test_result_does_not_depend_on_session_settings(spark, awkward_dir, name):
    conf_overrides = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    with overridden(spark, conf_overrides):
        assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
