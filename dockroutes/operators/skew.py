"""Enable Spark's skew join optimization for joins with hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame


def prepare_skew_join_lookup(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to a large skewed table on its grouping keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    An aggregate is already partitioned by its keys, so Spark would skip that shuffle and a single
    task would process all rows of the hot key. The extra rebalance is cheap.
    """
    return aggregated_df.hint("rebalance")
