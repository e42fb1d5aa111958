"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockroutes.schemas import INPUT_SCHEMAS
from dockroutes.sources.tables import get_table_path

T0 = datetime(2024, 1, 1)


def data_dir(name: str) -> str:
    """Return the path of a prepared test data directory, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def time_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from the start of 2024."""
    return T0 + timedelta(**offset)


def create_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_table(
    data_dir: os.PathLike | str, table: str, rows: Iterable[dict | tuple]
) -> str:
    """Write an input table to a data directory as Parquet and return its path."""
    os.makedirs(data_dir, exist_ok=True)
    path = get_table_path(str(data_dir), table)
    pq.write_table(create_arrow_table(INPUT_SCHEMAS[table], rows), path)
    return path


def trip(trip_id: int, start: str | None, end: str | None, **columns: object) -> dict:
    defaults = {"start_time": T0, "saved_at": T0}
    return {
        "trip_id": trip_id,
        "start_station_id": start,
        "end_station_id": end,
        **defaults,
        **columns,
    }


def _sort_key(row: tuple) -> tuple[str, str]:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), repr(row)


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as plain tuples in a deterministic order for comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def assert_same_rows(
    got: DataFrame | Iterable[tuple], wanted: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floats."""
    got = to_sorted_tuples(got)
    wanted = to_sorted_tuples(wanted)
    for actual_row, expected_row in zip(got, wanted):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(got) == len(wanted)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = get_table_path(data_dir, table)
            if os.path.exists(path):
                source = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{source}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert df.columns == expected_columns
    assert_same_rows(df, expected_rows)


def list_parquet_files(directory: Path) -> set[Path]:
    """List Parquet part files recursively. Spark generates new file names on every write."""
    return set(directory.rglob("part-*.parquet"))


class Stopped(Exception):
    """Raised to simulate the application being killed."""


def inject_failure_once(
    monkeypatch: pytest.MonkeyPatch,
    target: object,
    name: str,
    trigger_arg: str | None = None,
) -> None:
    """Patch a function to raise :class:`Stopped` on its next call, or its next with ``trigger_arg`` if given."""
    original = getattr(target, name)

    def fail_once(*args: object, **kwargs: object) -> object:
        if trigger_arg is None or trigger_arg in args:
            monkeypatch.setattr(target, name, original)
            raise Stopped(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, fail_once)
