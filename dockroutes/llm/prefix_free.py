"""Sort the suffixes of a corpus using prefix-free parsing.

A *trigger* is a short string selected by a rolling hash of its content alone. A *phrase* runs from
one trigger to the end of the next, so identical text yields identical phrases at any position.
The distinct phrases form the *dictionary*, and their sequence is the *parse*. A phrase suffix
contains exactly one trigger, at its end, so none is a proper prefix of another. Text suffixes
therefore sort by their phrase suffix, then by the rest of the parse (Boucher et al., "Prefix-free
parsing for building big BWTs", 2019).

Triggers here are closed syncmers (Edgar, 2021): strings whose minimum 4-byte hash is at either
end. Every string of the target length contains one, which bounds the phrase length.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from dockroutes.llm.arrays import (
    GOLDEN,
    lengths_to_offsets,
    run_start_mask,
    segment_ids,
    concat_ranges,
)

GRAM_BYTES = 4


class CorpusSuffixOrder(NamedTuple):
    """Text positions sorted by suffix, compared up to the target length.

    Each position is ``distance`` bytes before the trigger of an ``occurrence``. ``begins`` flags
    positions whose string differs from the previous one.
    """

    occurrence: np.ndarray
    distance: np.ndarray
    begins: np.ndarray


def _rank_unique_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct byte row, in sorted order, and every row's rank."""
    strings = np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
    return np.unique(strings, return_index=True, return_inverse=True)[1:]


@dataclass(frozen=True)
class PrefixFreeParser:
    """A prefix-free parser for finding repeated substrings of ``length`` bytes."""

    length: int

    def __post_init__(self) -> None:
        if not 8 <= self.length <= 256:
            raise ValueError(
                f"Repeats of 8 to 256 bytes can be sought, not of {self.length}"
            )

    @property
    def grams(self) -> int:
        """The number of 4-byte n-grams in a trigger."""
        return (self.length - 1) // 2

    @property
    def trigger_bytes(self) -> int:
        """The trigger length in bytes."""
        return self.grams + GRAM_BYTES - 1

    @property
    def reach(self) -> int:
        """The maximum offset of the first trigger within a string of the target length."""
        return self.length - self.trigger_bytes

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start offsets of all triggers in ``data``."""
        if len(data) < self.trigger_bytes:
            return np.empty(0, np.int64)
        grams = np.ndarray(len(data) - GRAM_BYTES + 1, "<u4", data, strides=(1,))
        hashes = grams * np.uint32(GOLDEN >> 32)
        minima, window_size = hashes, 1
        while window_size < self.grams:
            step = min(window_size, self.grams - window_size)
            minima = np.minimum(minima[:-step], minima[step:])
            window_size = window_size + step
        return np.flatnonzero(
            (minima == hashes[: len(minima)]) | (minima == hashes[-len(minima) :])
        )

    def contexts(
        self,
        data: np.ndarray,
        triggers: np.ndarray,
        max_dist: np.ndarray,
        min_dist: np.ndarray,
    ) -> np.ndarray:
        """Return one byte row per phrase occurrence, with its closing trigger at column ``reach``.

        Each row contains the strings that start between ``min_dist`` and ``max_dist`` bytes before
        the trigger, zero-padded on both sides.
        """
        offsets = np.arange(-self.reach, self.length)
        rows = data.take(triggers[:, None] + offsets, mode="clip")
        rows[
            (offsets < -max_dist[:, None])
            | (offsets >= self.length - min_dist[:, None])
        ] = 0
        return rows

    def corpus_order(
        self, contexts: np.ndarray, max_dist: np.ndarray, min_dist: np.ndarray
    ) -> CorpusSuffixOrder:
        """Sort these occurrences' suffixes by combining the dictionary and parse suffix arrays."""
        phrase_end = self.reach + self.trigger_bytes
        phrases = contexts[:, :phrase_end]
        dictionary, phrase_ids = _rank_unique_rows(
            np.column_stack([phrases, max_dist.astype(np.uint8)])
        )

        suffix_counts = max_dist[dictionary] + 1
        padded = np.pad(phrases[dictionary], ((0, 0), (0, self.reach)))
        suffixes = sliding_window_view(padded, self.length, axis=1)
        _, dictionary_rank = _rank_unique_rows(
            suffixes[
                segment_ids(suffix_counts), self.reach - concat_ranges(0, suffix_counts)
            ]
        )
        # Phrases are prefix-free, so a parse suffix sorts in the same order as its raw bytes.
        _, parse_rank = _rank_unique_rows(contexts[:, self.reach :])

        occurrence = segment_ids(max_dist - min_dist + 1)
        distance = concat_ranges(min_dist, max_dist - min_dist + 1)
        rank = dictionary_rank[
            lengths_to_offsets(suffix_counts)[phrase_ids[occurrence]] + distance
        ]
        order = np.argsort(rank * len(contexts) + parse_rank[occurrence])
        occurrence = occurrence[order]
        distance = distance[order]
        is_run_start = run_start_mask(rank[order])

        tied = np.flatnonzero(~is_run_start)
        trailing_bytes = contexts[:, phrase_end:]
        differs = (
            trailing_bytes[occurrence[tied]] != trailing_bytes[occurrence[tied - 1]]
        )
        within_length = np.arange(self.reach) < self.reach - distance[tied, None]
        is_run_start[tied] = (differs & within_length).any(axis=1)
        return CorpusSuffixOrder(occurrence, distance, is_run_start)
