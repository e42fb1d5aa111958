"""Top-N routes per station, stored by period for reuse in other reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockroutes.operators.ranking import DEFAULT_TOP_N, top_n_per_group
from dockroutes.schemas import END, LONG, ROUTE, START, TEXT, build_schema
from dockroutes.storage import files
from dockroutes.storage.table import PartitionedTable

TOP_LIST_SCHEMA = build_schema(
    period=TEXT,
    start_station_id=TEXT,
    end_station_id=TEXT,
    trip_count=LONG,
    route_rank=LONG,
    list_length=LONG,
)
STATION_COLUMN_BY_KIND = {"start": START, "end": END}
PERIOD_KINDS = ("month", "range")
MAX_ERROR_EXAMPLES = 50


class IncompleteStoreError(RuntimeError):
    """Raised for missing top-N lists. ``missing`` and the reported directory identify them all."""

    def __init__(self, message: str, missing: DataFrame) -> None:
        super().__init__(message)
        self.missing = missing


class TopListStore:
    """Top-N route lists per start station (``kind="start"``) or end station (``kind="end"``).

    A period is a string identifying the aggregation window: the first day of a month or, with
    ``periods="range"``, a ``Period.label``. Months and ranges overlap, so they are stored
    separately. Each period is one partition, sorted by station. Each entry records its list's
    length limit, which distinguishes a possibly truncated list from one that contains all of a
    station's routes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, kind: str, periods: str = "month"
    ) -> None:
        if kind not in STATION_COLUMN_BY_KIND:
            raise ValueError(
                f"A list kind is one of {list(STATION_COLUMN_BY_KIND)}, not {kind!r}"
            )
        if periods not in PERIOD_KINDS:
            raise ValueError(
                f"A period kind is one of {list(PERIOD_KINDS)}, not {periods!r}"
            )
        self.station = STATION_COLUMN_BY_KIND[kind]
        self._list = ["period", self.station]
        table_path = (
            f"{folder}/{kind}" if periods == "month" else f"{folder}/{kind}-{periods}"
        )
        self._table = PartitionedTable(
            spark,
            table_path,
            TOP_LIST_SCHEMA,
            F.col("period"),
            [self.station, "route_rank"],
        )

    def read(self, period: str | None = None) -> DataFrame:
        """Read all list entries, optionally filtered to one period."""
        return self._table.read(None if period is None else [period])

    def save(self, route_counts: DataFrame, length: int = DEFAULT_TOP_N) -> None:
        """Upsert the top-N list for each period and station in ``route_counts``.

        The counts must include all routes for every (period, station) pair present.
        """
        top_routes = top_n_per_group(route_counts, self._list, length)
        self._table.upsert(
            top_routes.withColumn("list_length", F.lit(length).cast("long")), self._list
        )

    def missing(
        self, required_keys: DataFrame, length: int = DEFAULT_TOP_N
    ) -> DataFrame:
        """Return the rows of ``required_keys`` with no stored top-N list where N >= ``length``."""
        stored_lists = self._list_heads().filter(F.col("list_length") >= length)
        return required_keys.join(stored_lists, self._list, "left_anti")

    def overall_top(
        self, required_keys: DataFrame, length: int = DEFAULT_TOP_N
    ) -> DataFrame:
        """Merge the stored lists into the overall top routes for each period in ``required_keys``.

        A route in the overall top N is also in its station's top N, so the result is exact once
        every station has a list. Raises :class:`IncompleteStoreError` if a required list is
        missing. ``station_count`` is the number of lists merged.
        """
        required_keys, periods = self._table.partitions_of(
            required_keys.select(*self._list).distinct()
        )
        self._require(required_keys, length)
        entries = self._table.read(periods)
        is_top_ranked = F.col("route_rank") == 1
        station_counts = entries.groupBy("period").agg(
            F.count_if(is_top_ranked).alias("station_count")
        )
        top_routes = top_n_per_group(
            entries.select("period", *ROUTE, "trip_count"), ["period"], length
        )
        return top_routes.join(station_counts, "period")

    def count_bounds(self) -> DataFrame:
        """Return lower and upper bounds on each listed route's count across all stored periods.

        The periods must not overlap. Summing the lists only gives a lower bound: a route missing
        from a full-length list may have had as many trips as that list's last entry (the cutoff).
        The upper bound adds the cutoffs of all the station's full-length lists, except those that
        contain the route.
        """
        entries = self.read()
        cutoffs = entries.filter(F.col("route_rank") == F.col("list_length")).select(
            *self._list, F.col("trip_count").alias("cutoff")
        )
        cutoff_totals = cutoffs.groupBy(self.station).agg(
            F.sum("cutoff").alias("allowance")
        )
        route_totals = (
            entries.join(cutoffs, self._list, "left")
            .groupBy(*ROUTE)
            .agg(
                F.count("*").alias("listed_periods"),
                F.sum("trip_count").alias("lower_count"),
                F.sum("cutoff").alias("known"),
            )
        )
        max_undercount = F.zeroifnull("allowance") - F.zeroifnull("known")
        return route_totals.join(cutoff_totals, self.station, "left").select(
            *ROUTE,
            "listed_periods",
            "lower_count",
            (F.col("lower_count") + max_undercount).alias("upper_count"),
        )

    def _list_heads(self) -> DataFrame:
        return self.read().filter(F.col("route_rank") == 1)

    def _require(self, required_keys: DataFrame, length: int) -> None:
        missing_keys = self.missing(required_keys, length)
        if examples := missing_keys.orderBy(*self._list).take(MAX_ERROR_EXAMPLES):
            report_path = f"{self._table.folder}/missing"
            missing_keys = files.save_documents(
                missing_keys.orderBy(*self._list), report_path
            )
            examples_text = ", ".join(
                f"{station!r} in {period}" for period, station in examples
            )
            raise IncompleteStoreError(
                f"{missing_keys.count()} list(s) of length {length} are not stored, such as {examples_text}. "
                f"All of them are listed in {report_path}",
                missing_keys,
            )
