"""Exact Jaccard similarity join within one tile of shingle sets, pruned with a bitmap filter.

Each shingle is hashed to one bit and XORed into its set's signature. Shared shingles cancel out,
so the Hamming distance between two signatures is at most the size of the symmetric difference.
This gives an upper bound on the overlap using only a few machine words (Sandes, Teodoro and Melo,
"Bitmap filter: speeding up exact set similarity joins with bitwise operations", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from dockroutes.llm import arrays

BITS_PER_SHINGLE = 2


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a bitmap signature per set: a row of 64-bit words sized for the tile's largest set."""
    lengths = np.diff(offsets)
    n_words = BITS_PER_SHINGLE * int(lengths.max()) // 64 + 1
    bitmaps = np.zeros(len(lengths) * n_words, np.int64)
    word_indices = arrays.segment_ids(lengths) * n_words + (shingles >> 6) % n_words
    np.bitwise_xor.at(bitmaps, word_indices, 1 << (shingles & 63))
    return bitmaps.view(np.uint64).reshape(len(lengths), n_words)


def overlaps(
    values: np.ndarray, offsets: np.ndarray, row: int, candidates: np.ndarray
) -> np.ndarray:
    """Return the intersection size of ``row`` with each candidate. Each list must be sorted."""
    row_values = values[offsets[row] : offsets[row + 1]]
    if not len(row_values):
        return np.zeros(len(candidates), np.int64)
    lengths = offsets[candidates + 1] - offsets[candidates]
    candidate_values = values[arrays.concat_ranges(offsets[candidates], lengths)]
    is_shared = (
        row_values.take(np.searchsorted(row_values, candidate_values), mode="clip")
        == candidate_values
    )
    return np.diff(
        arrays.lengths_to_offsets(is_shared)[arrays.lengths_to_offsets(lengths)]
    )


def links(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(row, matching rows, similarities)`` for each row with matches in the tile.

    Each row holds its set size ``n_shingles`` and the sorted ``shingles`` that may occur in other
    sets. Rows marked ``on_left`` are compared with the right side, or self-joined if it is empty.
    Pairs that share any ``earlier_anchors`` are handled by another tile and are skipped.
    """
    sizes = tile["n_shingles"].to_numpy()
    on_left = tile["on_left"].to_numpy()
    shingles, offsets = arrays.list_values(tile["shingles"])
    anchors = arrays.list_values(tile["earlier_anchors"])
    bitmaps = signatures(shingles, offsets)
    lengths = np.diff(offsets)
    overlap_num = threshold.numerator
    overlap_denom = threshold.numerator + threshold.denominator
    right_rows = np.flatnonzero(~on_left)
    for row in np.flatnonzero(on_left):
        candidates = right_rows if len(right_rows) else np.arange(row + 1, len(tile))
        min_overlap = -(-overlap_num * (sizes[row] + sizes) // overlap_denom)
        hamming = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        upper_bound = np.minimum(
            (lengths[row] + lengths[candidates] - hamming) // 2, lengths[row]
        )
        candidates = candidates[
            np.minimum(upper_bound, lengths[candidates]) >= min_overlap[candidates]
        ]
        if not len(candidates):
            continue
        candidates = candidates[overlaps(*anchors, row, candidates) == 0]
        overlap = overlaps(shingles, offsets, row, candidates)
        if (is_match := overlap >= min_overlap[candidates]).any():
            yield row, candidates[is_match], (
                overlap / (sizes[row] + sizes[candidates] - overlap)
            )[is_match]


def linked_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the tile's matching pairs and their similarity, with the smaller ``doc_id`` first."""
    doc_ids = tile["doc_id"].to_numpy()
    chunks = [(doc_ids[:0], doc_ids[:0], np.empty(0))]
    for row, matches, similarity in links(tile, threshold):
        pair_ids = doc_ids[row], doc_ids[matches]
        chunks.append((np.minimum(*pair_ids), np.maximum(*pair_ids), similarity))
    return pa.table(
        list(map(np.concatenate, zip(*chunks))), ["doc_id", "other_id", "similarity"]
    )


def linked_forest(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Reduce the tile's matches to connected components, with one row per matched set.

    ``root`` is the smallest ``set_id`` in the set's component, and ``n_links`` is the sum of
    ``copies`` over its direct neighbours.
    """
    set_ids = tile["set_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = set_ids.copy()
    link_counts = np.zeros(len(tile), np.int64)
    for row, matches, _ in links(tile, threshold):
        link_counts[row] += copies[matches].sum()
        link_counts[matches] += copies[row]
        roots_to_merge = np.unique(roots[np.append(matches, row)])
        if len(roots_to_merge) > 1:
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return pa.table({"set_id": set_ids, "root": roots, "n_links": link_counts}).filter(
        link_counts > 0
    )
