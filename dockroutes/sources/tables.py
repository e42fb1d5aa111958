"""Read the Parquet input tables using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockroutes.periods import Period
from dockroutes.schemas import INPUT_SCHEMAS, ROUTE, START_MONTH
from dockroutes.storage import files


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(
    spark: SparkSession,
    path: str,
    table_name: str,
    *extra_cols: str,
    for_period: Period | None = None,
) -> DataFrame:
    """Read ``path`` as the named input table, validating that the required columns exist.

    Spark reads missing columns as null, so without this check a wrong path would silently produce
    an empty report. Trips require only the start time, the station IDs and ``extra_cols``, so
    reports also work on loaded and paired trips. For a table partitioned by month, ``for_period``
    limits validation to the partition for the period's first month, if it exists.
    """
    schema = INPUT_SCHEMAS[table_name]
    validation_path = path
    if for_period:
        partition_path = (
            f"{path}/{START_MONTH}={for_period.start.date().replace(day=1)}"
        )
        validation_path = (
            partition_path if files.exists(spark, partition_path) else path
        )
    actual_cols = spark.read.parquet(validation_path).columns
    required_cols = (
        ["start_time", *ROUTE, *extra_cols] if table_name == "trips" else schema.names
    )
    if missing_cols := [name for name in required_cols if name not in actual_cols]:
        raise ValueError(
            f"{path} cannot serve as {table_name}: it lacks {', '.join(missing_cols)}"
        )
    return spark.read.schema(schema).parquet(path)


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named input table from ``data_dir``."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the named table's Parquet files from ``input_dir`` and its subdirectories.

    Set ``files_per_batch`` to process a backlog in multiple micro-batches, oldest files first.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir, recursiveFileLookup=True)
