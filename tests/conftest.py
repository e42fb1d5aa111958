from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from dockroutes.session import build_session, overridden

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local SparkSession in a time zone with DST to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def sliced_groups(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that even small test groups span many partitions."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
