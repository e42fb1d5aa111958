"""Directory, table and marker file helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_nonempty_dir(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory exists and is not empty."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return sorted(entry.getPath().getName() for entry in entries)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_marker(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON value to a marker file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> Any:
    """Return the value written by :func:`write_marker`, or None if it is missing or truncated."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def require_output(output: str | None) -> str:
    """Refuse a missing output folder, so that a job fails before it has done any work."""
    if not output or not output.strip():
        raise ValueError("An output folder is required")
    return output


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)


def read_parquet_if_exists(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read a Parquet directory with ``schema``, or return an empty DataFrame if it is missing."""
    if not exists(spark, folder):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.names)


def _ensure_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Ensure the target directory is new, empty or was previously written by this library.

    Ownership is recorded in a hidden sibling marker file, which survives an interrupted write.
    """
    parent_dir, dir_name = posixpath.split(folder.rstrip("/"))
    marker_path = posixpath.join(parent_dir, f".{dir_name}.dockroutes")
    if exists(spark, marker_path):
        return
    if is_nonempty_dir(spark, folder):
        raise FileExistsError(
            f"{folder} was not written by these jobs and will not be replaced"
        )
    write_marker(spark, marker_path, dir_name)


def write_table(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    keep_others: bool = False,
) -> None:
    """Overwrite a Parquet table, using dynamic partition overwrite if ``keep_others`` is set."""
    _ensure_safe_to_overwrite(rows.sparkSession, folder)
    writer = rows.write.option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    writer.partitionBy(*partition_by).mode("overwrite").parquet(folder)


def append_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Append rows to a Parquet table."""
    _ensure_safe_to_overwrite(rows.sparkSession, folder)
    rows.write.partitionBy(*partition_by).mode("append").parquet(folder)


def save_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    write_table(rows, folder, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def save_lines(rows: DataFrame, column: str, folder: str) -> None:
    """Write one column as text files, overwriting the directory."""
    _ensure_safe_to_overwrite(rows.sparkSession, folder)
    rows.select(column).write.mode("overwrite").text(folder)


def save_documents(documents_df: DataFrame, folder: str) -> DataFrame:
    """Write documents as JSON Lines, overwriting the directory, and read them back."""
    _ensure_safe_to_overwrite(documents_df.sparkSession, folder)
    documents_df.write.mode("overwrite").json(folder)
    return documents_df.sparkSession.read.schema(documents_df.schema).json(
        folder, mode="FAILFAST"
    )
