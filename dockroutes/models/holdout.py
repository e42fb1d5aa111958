"""Time-based train/test split for evaluating models on unseen trips."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockroutes.functions.times import timestamp_ntz_literal


def split_train_test(
    trips: DataFrame, training_end: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split trips by start time into train (before ``training_end``) and test (at or after it)."""
    is_training = F.col("start_time") < timestamp_ntz_literal(training_end)
    return trips.filter(is_training), trips.filter(~is_training)
