"""Replay an archived table in its original arrival order to backfill a streaming job."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockroutes.functions.times import epoch_seconds
from dockroutes.sources.lines import RESTORED_LINE_END, stream_lines
from dockroutes.sources.tables import stream_table
from dockroutes.storage.files import get_fs_and_path
from dockroutes.storage.scratch import new_scratch_path

MIN_REPLAY_BATCHES = 3
# A stream may hold an entire batch in state, so larger archives are split into more batches.
BATCH_ROWS_PER_CORE = 1_000_000
ARRIVAL_TIME_COLUMNS = {"trips": "saved_at", "dock_events": "received_at"}


@dataclass(frozen=True)
class Replay:
    """Consecutive batches of unmodified archived rows, delivered to ``stream`` one at a time."""

    stream: DataFrame
    folder: str
    deliveries: int

    def __iter__(self) -> Iterator[int]:
        """Move each staged batch into the stream's input directory and yield its index."""
        spark = self.stream.sparkSession
        for batch_index in range(self.deliveries):
            fs, staged_path = get_fs_and_path(
                spark, f"{self.folder}/waiting/delivery={batch_index}"
            )
            _, target_path = get_fs_and_path(
                spark, f"{self.folder}/inbox/{batch_index}"
            )
            if not fs.exists(staged_path):
                continue
            if not fs.rename(staged_path, target_path):
                raise OSError(f"Could not deliver {staged_path} to {target_path}")
            yield batch_index


def _create_replay_dir(spark: SparkSession) -> str:
    replay_dir = new_scratch_path(spark, "replay")
    fs, input_path = get_fs_and_path(spark, f"{replay_dir}/inbox")
    fs.mkdirs(input_path)
    return replay_dir


def _estimate_num_batches(df: DataFrame) -> int:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        MIN_REPLAY_BATCHES, math.ceil(df.count() / (num_cores * BATCH_ROWS_PER_CORE))
    )


def _assign_batch_index(df: DataFrame, order_col: Column, deliveries: int) -> Column:
    """Return a zero-based batch index that buckets ``order_col`` by approximate quantiles."""
    probabilities = [i / deliveries for i in range(1, deliveries)]
    positions_df = df.select(order_col.alias("position"))
    boundaries = positions_df.approxQuantile(
        "position", probabilities, 0.03 / deliveries
    )

    def bisect(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        return F.when(order_col > boundaries[mid], bisect(mid + 1, high)).otherwise(
            bisect(low, mid)
        )

    return bisect(0, len(boundaries)).alias("delivery")


def replay_table(
    df: DataFrame, table_name: str, deliveries: int | None = None
) -> Replay:
    """Replay ``trips`` or ``dock_events`` as Parquet files in arrival order."""
    replay_dir = _create_replay_dir(df.sparkSession)
    deliveries = deliveries or _estimate_num_batches(df)
    batch_index = _assign_batch_index(
        df, epoch_seconds(F.col(ARRIVAL_TIME_COLUMNS[table_name])), deliveries
    )
    df.select("*", batch_index).write.partitionBy("delivery").parquet(
        f"{replay_dir}/waiting"
    )
    return Replay(
        stream_table(df.sparkSession, f"{replay_dir}/inbox", table_name),
        replay_dir,
        deliveries,
    )


def replay_lines(lines_df: DataFrame, deliveries: int | None = None) -> Replay:
    """Replay archived lines as text files in ``line_id`` order."""
    replay_dir = _create_replay_dir(lines_df.sparkSession)
    deliveries = deliveries or _estimate_num_batches(lines_df)
    batched_df = lines_df.select(
        "line_text", _assign_batch_index(lines_df, F.col("line_id"), deliveries)
    )
    batched_df.write.partitionBy("delivery").text(
        f"{replay_dir}/waiting", lineSep=RESTORED_LINE_END
    )
    stream_df = stream_lines(
        lines_df.sparkSession, f"{replay_dir}/inbox", RESTORED_LINE_END
    )
    return Replay(stream_df, replay_dir, deliveries)
