"""Reporting periods, expressed in wall-clock time."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column

from dockroutes.functions.times import timestamp_ntz_literal


@dataclass(frozen=True)
class Period:
    """A timezone-naive time range, inclusive by default. It is empty if ``start > end``."""

    start: datetime
    end: datetime
    inclusive: bool = True

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise ValueError(
                "Period bounds are wall-clock times and must not carry a time zone"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> Period:
        """Parse both bounds from ISO 8601 strings, such as ``2024-02-29 23:59:59``."""
        return cls(datetime.fromisoformat(start), datetime.fromisoformat(end))

    @property
    def label(self) -> str:
        """An identifier for the period that is safe to use in a directory name."""
        bounds = f"{self.start.isoformat()}_{self.end.isoformat()}".replace(":", "")
        return bounds if self.inclusive else f"{bounds}_strict"

    def strict(self) -> Period:
        """Return a copy of the period with exclusive bounds."""
        return replace(self, inclusive=False)

    def encloses(self, time: Column) -> Column:
        """Return a boolean column indicating whether ``time`` is within the period."""
        start = timestamp_ntz_literal(self.start)
        end = timestamp_ntz_literal(self.end)
        return (
            time.between(start, end)
            if self.inclusive
            else (time > start) & (time < end)
        )
