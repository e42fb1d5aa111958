"""Base classes for streaming jobs, covering startup, catch-up runs and backfills."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections import Counter
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dockroutes.results import JobResult, finish_job
from dockroutes.session import overridden
from dockroutes.sources.replay import Replay
from dockroutes.storage import files
from dockroutes.storage.scratch import scratch_scope

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
STATE_PARTITIONS_KEY = "spark.dockroutes.statePartitions"
PROGRESS_RETENTION_CONF = {
    "spark.sql.streaming.numRecentProgressUpdates": str(2**31 - 1)
}

# Prevents streams that start concurrently from restoring each other's session config.
_start_lock = threading.Lock()


class StreamClosedError(RuntimeError):
    """Raised when starting a stream that has already been closed."""


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``output``.

    A new instance with the same output directory resumes from the checkpoint.
    """

    keeps_state = False

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = files.require_output(output)
        self.observed: Counter[str] = Counter()

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's transformation and sink, without a trigger or checkpoint location."""

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def metrics(self) -> dict[str, Any]:
        """Return job metrics: by default, the observed metrics summed over this instance's runs."""
        return dict(self.observed)

    def settle(self) -> None:
        """Flush any buffered state to the output. Must be idempotent."""

    def is_closed(self) -> bool:
        """Return whether the input is marked complete, even if the final flush was interrupted."""
        markers = ("_CLOSING", "_CLOSED")
        return any(
            files.exists(self.spark, f"{self.output}/{marker}") for marker in markers
        )

    def close(self) -> None:
        """Mark the input as complete and flush buffered state. Call again if interrupted."""
        files.write_marker(self.spark, f"{self.output}/_CLOSING", True)
        self.settle()
        files.write_marker(self.spark, f"{self.output}/_CLOSED", True)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval (e.g. ``"1 minute"``), or ``availableNow``."""
        if self.is_closed():
            raise StreamClosedError(f"The stream in {self.output} has been closed")
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        # A query copies the session config at startup, so a temporary override is enough.
        with _start_lock, overridden(
            self.spark, self._state_settings() if self.keeps_state else {}
        ):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all input that has arrived since the last run, then stop."""
        with overridden(self.spark, PROGRESS_RETENTION_CONF):
            query = self.start(stream)
            query.awaitTermination()
        for progress in query.recentProgress:
            for metrics_row in progress.observedMetrics.values():
                self.observed.update(metrics_row.asDict())

    def result(self) -> JobResult:
        """Return the current main output table and metrics."""
        return finish_job(type(self).__name__, self.rows(), **self.metrics())

    def backfill(self, replay: Replay) -> JobResult:
        """Replay a full archive, resuming from the checkpoint for each delivery, then close."""
        for _ in replay:
            self.catch_up(replay.stream)
        self.close()
        return self.result()

    def _state_settings(self) -> dict[str, str]:
        """Return the Spark config overrides for a stateful query.

        Unless configured explicitly, local mode uses at most one state partition per core. Every
        state partition writes files in every batch and Spark never coalesces them, so a shuffle
        partition count tuned for large batch jobs would overload the stream. The count is fixed
        at the first start, when a cluster may have only some of its cores available, so on a
        cluster it defaults to the shuffle partition count.
        """
        sc = self.spark.sparkContext
        default_partitions = int(self.spark.conf.get(SHUFFLE_PARTITIONS_KEY))
        if sc.master.split("[")[0] == "local":
            default_partitions = min(default_partitions, sc.defaultParallelism)
        return {
            SHUFFLE_PARTITIONS_KEY: self.spark.conf.get(
                STATE_PARTITIONS_KEY, str(default_partitions)
            ),
            # No job emits rows on a watermark advance alone; the next input evicts expired state.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }


class MicroBatchJob(StreamJob):
    """A streaming job that merges new or updated rows into its tables using ``foreachBatch``."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally, including any stateful ones."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as Spark retries a batch after a failure."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.write_batch(batch_df, batch_id)

        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
