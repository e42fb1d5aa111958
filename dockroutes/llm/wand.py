"""Block-max WAND over an inverted index, vectorized across thousands of queries.

Each query keeps one cursor per term in that term's posting list. With the cursors sorted, the
*pivot* is the first at which the cumulative list maxima reach the threshold. No earlier entry can
qualify, so lagging cursors skip to the pivot. The pivot's block is scored only if the sum of its
block maxima also reaches the threshold (Ding and Suel, "Faster top-k document retrieval using
block-max indexes", 2011). Blocks are ranges of entry ids, aligned across all lists. The threshold
is fixed, so every entry that reaches it is returned.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from dockroutes.llm.arrays import run_start_mask, concat_ranges

BLOCK_ENTRIES = 32
# Fixed-point representation of 1. Impacts are integers, so sums are order-independent.
FULL_SCORE = 1 << 20
EXHAUSTED = -1
LOW_32_MASK = (1 << 32) - 1


class BlockMaxIndex(NamedTuple):
    """Inverted index with postings grouped into one *cell* per (block, term), in that order."""

    # Sorted term hashes and each term's first cell.
    terms: np.ndarray
    first_cell: np.ndarray
    # Per cell: block, term, maximum impact in the cell and in its whole posting list, next cell in
    # the list, and offsets into the postings.
    block: np.ndarray
    term: np.ndarray
    block_max: np.ndarray
    list_max: np.ndarray
    next_cell: np.ndarray
    bounds: np.ndarray
    # Skip index: the cells in posting list order and their packed (term, block) keys.
    listed: np.ndarray
    listed_keys: np.ndarray
    # Per posting.
    entries: np.ndarray
    impacts: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, entries: np.ndarray, impacts: np.ndarray
    ) -> BlockMaxIndex:
        """Build an index from postings given as parallel term hash, entry id and impact arrays."""
        terms, term_ids = np.unique(hashes, return_inverse=True)
        order = np.lexsort((entries, term_ids, entries // BLOCK_ENTRIES))
        term_ids = term_ids[order]
        entries = entries[order]
        impacts = impacts[order]
        cell_starts = np.flatnonzero(run_start_mask(entries // BLOCK_ENTRIES, term_ids))
        block = entries[cell_starts] // BLOCK_ENTRIES
        term = term_ids[cell_starts]
        term_max = np.zeros(len(terms), np.int64)
        np.maximum.at(term_max, term_ids, impacts)

        cells_by_term = np.lexsort((block, term))
        is_list_start = run_start_mask(term[cells_by_term])
        next_cell = np.empty(len(cells_by_term), np.int64)
        next_cell[cells_by_term] = np.roll(
            np.where(is_list_start, EXHAUSTED, cells_by_term), -1
        )
        return cls(
            terms=terms,
            first_cell=cells_by_term[is_list_start],
            block=block,
            term=term,
            block_max=np.maximum.reduceat(impacts, cell_starts),
            list_max=term_max[term],
            next_cell=next_cell,
            bounds=np.append(cell_starts, len(entries)),
            listed=cells_by_term,
            listed_keys=(term << 32 | block)[cells_by_term],
            entries=entries,
            impacts=impacts,
        )

    def _skipped(self, cells: np.ndarray, target_blocks: np.ndarray) -> np.ndarray:
        """Seek each cell's list to its first cell at or after the target, or ``EXHAUSTED``."""
        search_keys = self.term[cells] << 32 | target_blocks
        found = self.listed.take(
            np.searchsorted(self.listed_keys, search_keys), mode="clip"
        )
        exists = (self.term[found] == self.term[cells]) & (
            self.block[found] >= target_blocks
        )
        return np.where(exists, found, EXHAUSTED)

    def _scores(self, rows: np.ndarray, cells: np.ndarray, n_rows: int) -> np.ndarray:
        """For each row, score every entry in the block that contains the row's cells."""
        counts = self.bounds[cells + 1] - self.bounds[cells]
        postings = concat_ranges(self.bounds[cells], counts)
        slots = (
            np.repeat(rows * BLOCK_ENTRIES, counts)
            + self.entries[postings] % BLOCK_ENTRIES
        )
        sums = np.bincount(slots, self.impacts[postings], n_rows * BLOCK_ENTRIES)
        return sums.reshape(n_rows, BLOCK_ENTRIES)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return ``(query, entry, score)`` rows for all scores at or above a positive threshold.

        Queries are given as parallel arrays of query ids and indices into ``self.terms``.
        Duplicate terms within a query count once.
        """
        results = [np.empty((0, 3), np.int64)]
        cursors = np.sort(query_ids << 32 | self.first_cell[term_ids])
        cursors = cursors[run_start_mask(cursors)]
        while len(cursors):
            query, cell = cursors >> 32, cursors & LOW_32_MASK
            starts = np.flatnonzero(run_start_mask(query))
            ends = np.append(starts[1:], len(cursors))
            row = np.repeat(np.arange(len(starts)), ends - starts)
            block = self.block[cell]

            prefix_sums = np.cumsum(self.list_max[cell])
            base_sums = prefix_sums[starts] - self.list_max[cell[starts]]
            pivots = np.searchsorted(prefix_sums, base_sums + threshold)
            pivot_block = np.where(
                pivots < ends, block.take(pivots, mode="clip"), LOW_32_MASK
            )
            target_block = pivot_block[row]
            lagging = np.flatnonzero(block < target_block)
            cell[lagging] = self._skipped(cell[lagging], target_block[lagging])

            at_pivot = np.flatnonzero(
                (self.block[cell] == target_block) & (cell != EXHAUSTED)
            )
            upper_bound = np.bincount(
                row[at_pivot], self.block_max[cell[at_pivot]], len(starts)
            )
            candidates = at_pivot[upper_bound[row[at_pivot]] >= threshold]
            scores = self._scores(row[candidates], cell[candidates], len(starts))
            rows, slots = np.nonzero(scores >= threshold)
            entries = pivot_block[rows] * BLOCK_ENTRIES + slots
            results.append(
                np.column_stack(
                    [query[starts[rows]], entries, scores[rows, slots].astype(int)]
                )
            )

            cell[at_pivot] = self.next_cell[cell[at_pivot]]
            cursors = np.sort((query << 32 | cell)[cell != EXHAUSTED])
        return np.concatenate(results)
