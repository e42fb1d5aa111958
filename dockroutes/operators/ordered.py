"""Skew-resistant lag, lead and running totals over groups of any size.

A window sends a whole group to one task, which fails on hot keys, such as a board or shared account
with a third of all rows. This module range-partitions rows into partitions of similar size and runs
the window per segment: the rows of one group within one partition. Only a partition's first and
last groups can span partitions, so one summary row for each carries state across the boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dockroutes.storage.scratch import materialize

GROUP = "_group"
SLICE = "_slice"
PLACE = "_place"
CARRIED = "_carried"


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """Rows grouped by ``keys``, with a fixed order within each group. Create with :meth:`of`."""

    keys: Sequence[str]
    sliced: DataFrame
    at_edges: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        *,
        drop_copies: bool = False,
    ) -> OrderedGroups:
        """Group rows and sort them ascending by ``order_by``, scanning the input at most twice.

        ``drop_copies`` removes exact duplicates first. With no ``keys``, all rows form one group.
        Range boundaries are sampled, so the partitions are materialized to keep them consistent
        across downstream reads.
        """
        df = df.distinct() if drop_copies else df
        sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
            *keys, *order_by
        )
        helper_cols = {
            GROUP: F.xxhash64(*keys) if keys else F.lit(0),
            SLICE: F.spark_partition_id(),
            PLACE: F.monotonically_increasing_id(),
        }
        partitioned_df = materialize(sorted_df.withColumns(helper_cols))
        if not keys:
            return cls(keys, partitioned_df, partitioned_df)
        first_and_last = F.array(F.min_by(GROUP, PLACE), F.max_by(GROUP, PLACE))
        # Safe to broadcast: at most two rows per shuffle partition.
        boundary_groups = (
            partitioned_df.groupBy(SLICE)
            .agg(first_and_last.alias("ends"))
            .select(F.explode("ends").alias(GROUP))
        )
        return cls(
            keys,
            partitioned_df,
            partitioned_df.join(F.broadcast(boundary_groups), GROUP, "left_semi"),
        )

    def rows(self) -> DataFrame:
        """Return all rows with any added columns, dropping the internal helper columns."""
        return self.sliced.drop(GROUP, SLICE, PLACE)

    def with_previous(self, name: str, *columns: str) -> OrderedGroups:
        """Add a struct of ``columns`` from the previous row; null for a group's first row."""
        return self._with_neighbour(name, F.struct(*columns), F.lag, F.max_by)

    def with_next(self, name: str, *columns: str) -> OrderedGroups:
        """Add a struct of ``columns`` from the next row; null for a group's last row."""
        return self._with_neighbour(name, F.struct(*columns), F.lead, F.min_by)

    def with_running_total(self, name: str, value: Column) -> OrderedGroups:
        """Add a per-group running total of a non-null ``value``, including the current row."""
        frame_start = Window.unboundedPreceding
        return self._with_column(
            name,
            within=lambda window: F.sum(value).over(
                window.rowsBetween(frame_start, Window.currentRow)
            ),
            summary=F.sum(value),
            across=lambda window: F.sum(CARRIED).over(
                window.rowsBetween(frame_start, -1)
            ),
            stitch=lambda total, offset: total + F.zeroifnull(offset),
        )

    def with_row_number(self, name: str) -> OrderedGroups:
        """Add a 1-based, 64-bit row number within each group."""
        return self.with_running_total(name, F.lit(1))

    def _with_neighbour(
        self,
        name: str,
        value: Column,
        offset_fn: Callable[..., Column],
        boundary_fn: Callable[..., Column],
    ) -> OrderedGroups:
        return self._with_column(
            name,
            within=offset_fn(value).over,
            summary=boundary_fn(value, PLACE),
            across=offset_fn(CARRIED).over,
            stitch=F.coalesce,
        )

    def _with_column(
        self,
        name: str,
        within: Callable[[WindowSpec], Column],
        summary: Column,
        across: Callable[[WindowSpec], Column],
        stitch: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Add a column by evaluating ``within`` per segment and combining across partitions.

        ``summary`` aggregates a segment to one value, ``across`` derives each segment's carry-over
        from its group's summaries, and ``stitch`` combines that with the result of ``within``.
        """
        # Struct equality is null-safe per field, so groups with a null key still match in the join.
        segment_key = F.struct(*self.keys, SLICE)
        group_window = Window.partitionBy(GROUP, *self.keys).orderBy(SLICE)
        segment_window = Window.partitionBy(*self.keys, SLICE).orderBy(PLACE)
        # Safe to broadcast: at most two rows per shuffle partition.
        carry_over = (
            self.at_edges.groupBy(GROUP, *self.keys, SLICE)
            .agg(summary.alias(CARRIED))
            .select(segment_key.alias("_share"), across(group_window).alias(CARRIED))
        )

        def add_column(df: DataFrame) -> DataFrame:
            return (
                df.withColumn(name, within(segment_window))
                .join(F.broadcast(carry_over), segment_key == F.col("_share"), "left")
                .withColumn(name, stitch(F.col(name), F.col(CARRIED)))
                .drop("_share", CARRIED)
            )

        return replace(
            self, sliced=add_column(self.sliced), at_edges=add_column(self.at_edges)
        )
