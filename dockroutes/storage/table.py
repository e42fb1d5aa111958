"""A partitioned Parquet table with exactly-once merges.

Directory layout::

    rows/      the data, a standard partitioned Parquet table that any tool can read
    staged/    the new contents of the partitions affected by the latest merge
    applied/   one commit marker per merged change

A merge fully stages the new partitions before overwriting the existing ones. If the application
stops in between, the next merge republishes the staged data first, so no partition is lost and no
change is applied twice. After an interrupted overwrite, reads fail until the table is overwritten
again. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockroutes.functions.times import month_of
from dockroutes.schemas import TEXT, extend_schema
from dockroutes.storage import files
from dockroutes.storage.scratch import materialize_with_metrics, scratch_scope

PARTITION_COLUMN = "part"
DEFAULT_BUCKETS = 8

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


class IncompleteTableError(RuntimeError):
    """Raised when reading a table whose overwrite has started but not completed."""


class PartitionedTable:
    """A fixed-schema table partitioned by an expression that must never be null."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partition_expr: Column,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.partition = partition_expr.cast("string")
        self.sort_by = sort_by
        self._filed_schema = extend_schema(schema, **{PARTITION_COLUMN: TEXT})
        self._rows = f"{folder}/rows"
        self._staged = f"{folder}/staged"
        self._applied = f"{folder}/applied"
        self._replacement = f"{folder}/_REPLACEMENT"

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Empty before the first write."""
        if partitions is None:
            return self._read_where(F.lit(True))
        return self._read_where(F.col(PARTITION_COLUMN).isin(list(partitions)))

    def exists(self) -> bool:
        """Return whether at least one write has been committed."""
        return files.is_nonempty_dir(self.spark, self._applied)

    def has_applied(self, change_id: str) -> bool:
        """Return whether the given change has been applied to the table."""
        return files.exists(self.spark, f"{self._applied}/{change_id}")

    def applied_changes(self) -> list[str]:
        """Recover any interrupted merge, then return the sorted IDs of all applied changes."""
        self._finish_interrupted_merge()
        return files.list_dir(self.spark, self._applied)

    def partitions_of(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Materialize ``df`` and return it with its distinct partition values."""
        df, metrics = materialize_with_metrics(
            df, self.spark, names=F.collect_set(self.partition)
        )
        return df, list(metrics["names"])

    def overwrite(self, df: DataFrame, change_id: str | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        change_id = change_id or uuid.uuid4().hex
        self._finish_interrupted_merge()
        is_replacement = self.exists()
        if is_replacement:
            files.write_marker(self.spark, self._replacement, "begun")
        files.write_table(self._arrange(df), self._rows, [PARTITION_COLUMN])
        self._record(change_id)
        if is_replacement:
            files.write_marker(self.spark, self._replacement, "ended")

    def merge(
        self, changes: DataFrame, merge_fn: MergeFn, change_id: str | None = None
    ) -> bool:
        """Rewrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``.

        ``merge_fn`` must return at least one row per affected partition; other partitions are not
        read. Returns False and skips the merge if ``change_id`` has already been applied.
        """
        change_id = change_id or uuid.uuid4().hex
        self._finish_interrupted_merge()
        if self.has_applied(change_id):
            return False
        if not self.exists():
            self.overwrite(
                merge_fn(files.create_empty_df(self.spark, self.schema), changes),
                change_id,
            )
            return True
        with scratch_scope(self.spark):
            changes, affected_partitions = self.partitions_of(changes)
            if affected_partitions:
                self._stage(
                    merge_fn(self.read(affected_partitions), changes), change_id
                )
                self._publish()
        self._record(change_id)
        return True

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``df``, replacing all existing rows with matching keys. Idempotent."""
        self.merge(
            df, lambda old, new: old.join(new, list(keys), "left_anti").unionByName(new)
        )

    def add(self, counts: DataFrame, keys: Sequence[str], change_id: str) -> bool:
        """Add the non-key columns of ``counts`` to the stored totals for the same keys."""
        totals = [
            F.sum(name).alias(name) for name in self.schema.names if name not in keys
        ]
        return self.merge(
            counts,
            lambda old, new: old.unionByName(new).groupBy(*keys).agg(*totals),
            change_id,
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as new files without rewriting existing files."""
        self._finish_interrupted_merge()
        if not self.exists():
            self._record("created")
        files.append_table(self._arrange(df), self._rows, [PARTITION_COLUMN])

    def _read_where(self, partition_filter: Column) -> DataFrame:
        if not self.exists():
            return files.create_empty_df(self.spark, self.schema)
        if files.read_marker(self.spark, self._replacement) == "begun":
            raise IncompleteTableError(
                f"{self.folder} is only half replaced; run its job again"
            )
        df = files.read_parquet_if_exists(self.spark, self._rows, self._filed_schema)
        return df.filter(partition_filter).drop(PARTITION_COLUMN)

    def _arrange(self, df: DataFrame) -> DataFrame:
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        output_df = df.select(*self.schema.names).withColumn(
            PARTITION_COLUMN, self.partition
        )
        return output_df.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
            PARTITION_COLUMN, *self.sort_by
        )

    def _stage(self, df: DataFrame, change_id: str) -> None:
        files.write_table(self._arrange(df), self._staged, [PARTITION_COLUMN])
        files.write_marker(self.spark, f"{self._staged}/_CHANGE", change_id)

    def _publish(self) -> None:
        staged_df = self.spark.read.schema(self._filed_schema).parquet(self._staged)
        sorted_df = staged_df.sortWithinPartitions(PARTITION_COLUMN, *self.sort_by)
        files.write_table(sorted_df, self._rows, [PARTITION_COLUMN], keep_others=True)

    def _record(self, change_id: str) -> None:
        files.write_marker(self.spark, f"{self._applied}/{change_id}", change_id)

    def _finish_interrupted_merge(self) -> None:
        change_id = files.read_marker(self.spark, f"{self._staged}/_CHANGE")
        if change_id and not self.has_applied(change_id):
            self._publish()
            self._record(change_id)


class MonthlyTable(PartitionedTable):
    """A table partitioned by the calendar month of a timestamp or date column."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, time: str
    ) -> None:
        super().__init__(spark, folder, schema, month_of(F.col(time)), [time])
        self.time = time

    def read_between(self, start: date, end: date) -> DataFrame:
        """Read rows from ``start`` to ``end`` inclusive, pruning partitions outside the range."""
        data_type = self.schema[self.time].dataType
        lower, upper = (
            F.lit(bound.isoformat()).cast(data_type) for bound in (start, end)
        )
        month_filter = (
            F.col(PARTITION_COLUMN)
            .cast("date")
            .between(month_of(lower), month_of(upper))
        )
        return self._read_where(month_filter).filter(
            F.col(self.time).between(lower, upper)
        )


class BucketedTable(PartitionedTable):
    """A table hash-partitioned and sorted by a key column.

    The bucket count is persisted on the first write; after that, ``buckets`` is ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self.key = key
        self._layout = f"{folder}/_BUCKETS"
        self.buckets = files.read_marker(spark, self._layout) or buckets
        super().__init__(
            spark, folder, schema, F.pmod(F.xxhash64(key), F.lit(self.buckets)), [key]
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys``, reading only the matching buckets."""
        lookup_keys, buckets = self.partitions_of(
            keys.select(self.key).dropna().distinct()
        )
        return (
            self.read(buckets)
            .join(lookup_keys, self.key, "left_semi")
            .select(*self.schema.names)
        )

    def fetch_one(self, key: str | int) -> DataFrame:
        """Look up one key in its bucket, where Parquet statistics skip most of the data."""
        value = F.lit(key).cast(self.schema[self.key].dataType)
        [bucket] = (
            self.spark.range(1)
            .select(value.alias(self.key))
            .select(self.partition)
            .first()
        )
        return self.read([bucket]).filter(F.col(self.key) == value)

    def _record(self, change_id: str) -> None:
        if not self.exists():
            files.write_marker(self.spark, self._layout, self.buckets)
        super()._record(change_id)
