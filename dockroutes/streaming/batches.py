"""Tables with idempotent micro-batch writes, so that retrying a batch is safe."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockroutes.schemas import LONG, TEXT, extend_schema
from dockroutes.storage import files

BATCHES_PER_COMPACTION = 32


@dataclass(frozen=True)
class BatchLog:
    """An append-only Parquet table, partitioned by the optional ``filed_by`` column and batch."""

    spark: SparkSession
    folder: str
    schema: StructType
    filed_by: str | None = None

    def append(self, rows: DataFrame, batch_id: int | str) -> None:
        """Append a batch's rows, overwriting any from a previous attempt at the same batch."""
        rows = rows.select(*self.schema.names)
        if self.filed_by is None:
            files.write_table(rows, f"{self.folder}/batch={batch_id}")
        else:
            output_df = rows.hint("rebalance", self.filed_by).withColumn(
                "batch", F.lit(str(batch_id))
            )
            files.write_table(
                output_df, self.folder, [self.filed_by, "batch"], keep_others=True
            )

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read all batches, or only those before ``before_batch``."""
        rows = files.read_parquet_if_exists(
            self.spark, self.folder, extend_schema(self.schema, batch=TEXT)
        )
        if before_batch is not None:
            rows = rows.filter(F.col("batch").try_cast("long") < before_batch)
        return rows.drop("batch")


@dataclass(frozen=True)
class Watermark:
    """The time before which a stream's results are final. It only moves forward."""

    spark: SparkSession
    path: str

    def before(self, batch_id: int) -> datetime:
        """Return the watermark as of the start of the given batch's first attempt."""
        marker = files.read_marker(self.spark, self.path)
        if marker is None:
            return datetime.min
        return datetime.fromisoformat(
            marker["after" if marker["batch"] < batch_id else "before"]
        )

    def advance(self, time: datetime, batch_id: int) -> datetime:
        """Advance the watermark to ``time`` if that is later, and return the resulting value."""
        previous = self.before(batch_id)
        updated = max(previous, time)
        marker = {
            "batch": batch_id,
            "before": previous.isoformat(),
            "after": updated.isoformat(),
        }
        files.write_marker(self.spark, self.path, marker)
        return updated


@dataclass(frozen=True)
class BatchStateTable:
    """State persisted between micro-batches.

    Unlike per-key state, this is a regular table, so no key has to fit in a single task. Writes
    alternate between two slots: a batch never overwrites the slot it read, so a retry sees the
    same input state.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    def read(self, before_batch: float = math.inf) -> DataFrame:
        """Read the latest state, or the latest state written before ``before_batch``."""
        slot = self._latest_slot(before_batch)
        if slot is None:
            return files.create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/{slot}")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Save ``rows`` as the state for subsequent batches."""
        free_slot = "b" if self._latest_slot(batch_id) == "a" else "a"
        slot_path = f"{self.folder}/{free_slot}"
        files.write_table(rows.select(*self.schema.names).hint("rebalance"), slot_path)
        files.write_marker(self.spark, f"{slot_path}/_BATCH", batch_id)

    def latest_batch(self, before_batch: float = math.inf) -> int:
        """Return the ID of the batch whose state :meth:`read` returns, or -1 if there is none."""
        slot = self._latest_slot(before_batch)
        return (
            files.read_marker(self.spark, f"{self.folder}/{slot}/_BATCH")
            if slot
            else -1
        )

    def _latest_slot(self, before_batch: float) -> str | None:
        slot_by_batch = {
            files.read_marker(self.spark, f"{self.folder}/{slot}/_BATCH"): slot
            for slot in "ab"
        }
        prior_batches = [
            batch
            for batch in slot_by_batch
            if batch is not None and batch < before_batch
        ]
        return slot_by_batch[max(prior_batches)] if prior_batches else None


class MergeOnReadTable:
    """A table with one row per key, where each batch writes only its changed rows.

    A change replaces the row with the same key or, if the table is ``additive``, is added to it.
    Reads merge the recent ``changes`` into the ``base``. The two are periodically compacted into a
    new base, after which the change directories are reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        additive: bool = False,
    ) -> None:
        self.schema = schema
        self.keys = keys
        self.additive = additive
        self._base = BatchStateTable(spark, f"{folder}/base", schema)
        self._changes = BatchLog(
            spark, f"{folder}/changes", extend_schema(schema, changed_in=LONG)
        )

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Write a batch's changes. Must be called for every batch, even one with no changes."""
        slot = batch_id % BATCHES_PER_COMPACTION
        self._changes.append(
            changes.withColumn("changed_in", F.lit(batch_id).cast("long")), slot
        )
        if slot == BATCHES_PER_COMPACTION - 1:
            self._base.write(self._resolved(batch_id, batch_id + 1), batch_id)

    def read(self, before_batch: float = math.inf) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the in-progress batch."""
        return self._resolved(before_batch, before_batch)

    def _resolved(self, base_before: float, changes_before: float) -> DataFrame:
        base_batch_id = self._base.latest_batch(base_before)
        batch_col = F.col("changed_in")
        changes = self._changes.read().filter(
            (batch_col > base_batch_id) & (batch_col < changes_before)
        )
        base = self._base.read(base_before).withColumn(
            "changed_in", F.lit(base_batch_id)
        )
        agg_exprs = (
            (F.sum(name) if self.additive else F.max_by(name, batch_col)).alias(name)
            for name in self.schema.names
            if name not in self.keys
        )
        return (
            base.unionByName(changes)
            .groupBy(*self.keys)
            .agg(*agg_exprs)
            .select(*self.schema.names)
        )
