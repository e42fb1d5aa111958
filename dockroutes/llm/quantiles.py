"""A mergeable quantile sketch implemented with built-in aggregates.

The sketch counts values in logarithmic buckets, so every quantile has a bounded relative error
(Masson, Rim and Lee, "DDSketch", 2019). Merging sums the counts. A sketch is therefore independent
of row order and partitioning, and a task retry cannot change a threshold.
It is stored as a sorted array of ``(value, count)`` with about 60 entries per order of magnitude.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockroutes.llm.corpus import let

RELATIVE_ERROR = 0.02
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def _aggregate_buckets(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = buckets.groupBy(*keys, "value").agg(F.sum("count").alias("count"))
    entries = F.sort_array(F.collect_list(F.struct("value", "count")))
    return counts.groupBy(*keys).agg(entries.alias("sketch"))


def build_sketches(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Build one ``sketch`` per group from a non-null, non-negative numeric column."""
    bucket = F.ceil(F.log(column) / math.log(BUCKET_GROWTH_FACTOR))
    value = F.when(
        F.col(column) > 0,
        F.pow(BUCKET_GROWTH_FACTOR, bucket) * 2 / (BUCKET_GROWTH_FACTOR + 1),
    ).otherwise(0.0)
    return _aggregate_buckets(
        df.select(*keys, value.alias("value"), F.lit(1).alias("count")), keys
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``. Each resulting ``sketch`` equals one built from the raw rows."""
    return _aggregate_buckets(sketches.select(*keys, F.inline("sketch")), keys)


def size(sketch: Column) -> Column:
    """Return the number of values counted in a sketch."""
    return F.aggregate(
        sketch, F.lit(0).cast("long"), lambda acc, entry: acc + entry["count"]
    )


def quantile(sketch: Column, probability: float) -> Column:
    """Return the smallest sketch value whose cumulative fraction is at least ``probability``."""

    def make_state(cumulative_count: Column, value: Column) -> Column:
        return F.struct(
            cumulative_count.cast("long").alias("seen"), value.alias("value")
        )

    def value_at_rank(rank: Column) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            next_state = make_state(acc.seen + entry["count"], entry.value)
            return F.when(acc.seen < rank, next_state).otherwise(acc)

        return F.aggregate(
            sketch, make_state(F.lit(0), sketch[0].value), accumulate
        ).value

    return let(size(sketch) * probability, value_at_rank)
