"""Checkpointed outputs for multi-step jobs, so that a restart reruns only incomplete steps."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dockroutes.storage import files

COMPLETION_MARKER = "_FINISHED"


class IncompleteOutputError(RuntimeError):
    """Raised when reading an output directory that has no completion marker."""


def read_completed_output(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a step's output, raising ``IncompleteOutputError`` if it is not fully written."""
    if files.read_marker(spark, f"{path}/{COMPLETION_MARKER}") is None:
        raise IncompleteOutputError(f"{path} has not been completed")
    return spark.read.schema(schema).parquet(path)


class RestartableRun:
    """A job run that writes each step to its own directory under ``output``.

    A step is complete once its directory contains a marker with the run's parameters. The marker
    is written after the data, and markers from runs with different parameters are ignored.
    """

    def __init__(
        self, spark: SparkSession, output: str | None, **parameters: str | int
    ) -> None:
        self.spark = spark
        self.output = files.require_output(output)
        self.parameters = parameters
        self.computed: list[str] = []

    def step(
        self,
        name: str,
        schema: StructType,
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return a step's saved output, computing and writing it first if it is incomplete."""
        path = f"{self.output}/{name}"
        if (
            files.read_marker(self.spark, f"{path}/{COMPLETION_MARKER}")
            != self.parameters
        ):
            files.write_table(build_fn().select(*schema.names), path, partition_by)
            files.write_marker(
                self.spark, f"{path}/{COMPLETION_MARKER}", self.parameters
            )
            self.computed.append(name)
        return read_completed_output(self.spark, path, schema)
