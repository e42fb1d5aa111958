"""Job results: the output DataFrame and the metrics collected during the run."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """The main output of a job and its metrics, such as the number of blank input lines."""

    rows: DataFrame
    metrics: Mapping[str, Any]


def finish_job(job: str, rows: DataFrame, **metrics: Any) -> JobResult:
    """Log a job's metrics and return them together with its rows."""
    formatted_metrics = " ".join(f"{name}={value}" for name, value in metrics.items())
    logger.info("%s finished %s", job, formatted_metrics)
    return JobResult(rows, metrics)
