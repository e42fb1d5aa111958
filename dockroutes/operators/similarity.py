"""Stations whose riders go to the same places.

Joining histograms on the destination would emit every pair of stations that share one, and nearly
all share the hub. Instead the stations are hashed into blocks and one triangle of the similarity
matrix is computed tile by tile, as matrix products. A tile passes on only the best few partners of
each of its stations, so the result is exact and no list of pairs is ever shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockroutes.operators.counts import count_routes
from dockroutes.operators.ranking import first_n_per_group
from dockroutes.schemas import DOUBLE, END, START, TEXT, build_schema
from dockroutes.storage.scratch import materialize_with_metrics

STATIONS_PER_BLOCK = 2048
ENTRIES_PER_BLOCK = 500_000
MIN_BLOCKS = 3
DESTINATIONS_PER_PRODUCT = 4096
# Similarities that agree to this many decimals are tied, and the lesser id wins.
TIE_DECIMALS = 9

SIMILAR_STATIONS_SCHEMA = build_schema(
    station_id=TEXT, similar_station_id=TEXT, similarity=DOUBLE, rounded=DOUBLE
)


def _make_tile_top_k_fn(length: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The work of one tile, as a closure that executors can run without this package."""

    def partners(
        cosines: np.ndarray, row_ids: pd.Index, column_ids: pd.Index
    ) -> pd.DataFrame:
        rounded = np.where(cosines > 0, cosines.round(TIE_DECIMALS), -1.0)
        best_columns = np.argsort(-rounded, axis=1, kind="stable")[:, :length]
        rows, places = np.nonzero(
            np.take_along_axis(rounded, best_columns, axis=1) >= 0
        )
        columns = best_columns[rows, places]
        return pd.DataFrame(
            {
                "station_id": row_ids[rows],
                "similar_station_id": column_ids[columns],
                "similarity": cosines[rows, columns],
                "rounded": rounded[rows, columns],
            }
        )

    def best(tile: pd.DataFrame) -> pd.DataFrame:
        sides = [
            tile[tile["block"] == tile[edge]] for edge in ("row_block", "column_block")
        ]
        (row_no, row_ids), (column_no, column_ids) = (
            pd.factorize(side[START], sort=True) for side in sides
        )
        shared = pd.Index(sides[0][END].unique()).intersection(sides[1][END].unique())
        entries = [
            (
                station_no,
                shared.get_indexer(side[END]),
                side["trip_count"].to_numpy(np.float64),
            )
            for side, station_no in zip(sides, (row_no, column_no))
        ]

        dots = np.zeros((len(row_ids), len(column_ids)))
        for first in range(0, len(shared), DESTINATIONS_PER_PRODUCT):
            width = min(DESTINATIONS_PER_PRODUCT, len(shared) - first)
            slabs = [np.zeros((height, width)) for height in dots.shape]
            for slab, (station_no, place, counts) in zip(slabs, entries):
                inside = (place >= first) & (place < first + width)
                slab[station_no[inside], place[inside] - first] = counts[inside]
            dots += slabs[0] @ slabs[1].T

        norms = [
            np.sqrt(np.bincount(station_no, counts**2))
            for station_no, _, counts in entries
        ]
        cosines = dots / np.outer(*norms)
        if tile["row_block"].iat[0] == tile["column_block"].iat[0]:
            np.fill_diagonal(cosines, 0)
            return partners(cosines, row_ids, row_ids)
        views = (cosines, row_ids, column_ids), (cosines.T.copy(), column_ids, row_ids)
        return pd.concat([partners(*view) for view in views])

    return best


def find_most_similar_stations(
    trips: DataFrame, length: int = 5, block_stations: int = STATIONS_PER_BLOCK
) -> DataFrame:
    """For each start station, the others with the highest cosine of destination histograms."""
    histograms, seen = materialize_with_metrics(
        count_routes(trips),
        stations=F.approx_count_distinct(START),
        entries=F.count("*"),
    )
    needed = max(seen["stations"] / block_stations, seen["entries"] / ENTRIES_PER_BLOCK)
    blocks = max(MIN_BLOCKS, math.ceil(needed))
    tile = {
        "row_block": F.least("block", "other"),
        "column_block": F.greatest("block", "other"),
    }
    partners = (
        histograms.withColumn("block", F.pmod(F.xxhash64(START), F.lit(blocks)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .withColumns(tile)
        .drop("other")
        .groupBy(*tile)
        .applyInPandas(_make_tile_top_k_fn(length), SIMILAR_STATIONS_SCHEMA)
    )
    order = [F.desc("rounded"), F.col("similar_station_id")]
    ranked = first_n_per_group(partners, ["station_id"], order, length, "similar_rank")
    return ranked.select(
        "station_id", "similar_rank", "similar_station_id", "similarity"
    )
