"""Vectorised operations on a batch of texts within a task.

Variable-length sequences are stored as a flat values array plus an offsets array, ``bounds``:
sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19
WHITE_SPACE = b" \t\n\v\f\r"
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to cumulative offsets, starting at 0."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the sequence index of each flattened value, given the sequence lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def reduce_over_runs(
    reducer: np.ufunc, values: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """Reduce each run and repeat the result for every row in that run."""
    return reducer.reduceat(values, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. Inverse of :func:`text_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def list_values(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list column. Null lists count as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(np.asarray(lengths))


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of :func:`list_values`."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``size`` bytes of ``text``."""
    for batch in filter(len, batches):
        offsets = text_bytes(batch["text"])[1][:-1]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(offsets // size)), len(batch)]
        ):
            yield batch[start:end]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values in place."""
    values ^= values >> 30
    values *= MIX_1
    values ^= values >> 27
    values *= MIX_2
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, in 8-byte blocks. Spans must be non-empty."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    block_counts = (lengths + 7) >> 3
    bounds = lengths_to_offsets(block_counts)
    byte_offsets = concat_ranges(0, block_counts) << 3
    blocks = sliding_windows[np.repeat(starts, block_counts) + byte_offsets]
    blocks[bounds[1:] - 1] <<= ((-lengths & 7) << 3).astype(np.uint64)
    blocks += byte_offsets.view(np.uint64) * GOLDEN
    prefix_sums = np.cumsum(mix64(blocks))[bounds[1:] - 1]
    return mix64(np.diff(prefix_sums, prepend=np.uint64(0)) + lengths.astype(np.uint64))


def hash_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets. ``separators`` must include a space."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    data, bounds = text_bytes(pc.binary_join_element_wise(texts, space, empty))
    is_word_byte = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(is_word_byte), bool)
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    return hash_spans(data, starts, ends - starts), np.searchsorted(starts, bounds)


def hash_shingles(
    words: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and per-text offsets.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    lengths = np.diff(bounds)
    shingle_counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    padded = np.insert(words, np.repeat(bounds[1:], width), 0)
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        mix64(hashes)
    starts = bounds[:-1] + width * np.arange(len(lengths))
    return hashes[concat_ranges(starts, shingle_counts)], lengths_to_offsets(
        shingle_counts
    )
