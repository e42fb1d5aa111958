"""Find records with duplicate keys in a large dataset where most keys are unique.

A corpus has about as many shingles or phrases as it has words, and most occur once. Shuffling them
as individual rows would move several times the corpus size. Instead, each task hash-partitions its
records into buckets and emits one row of packed columns per bucket.

The caller's ``resolve`` function splits a batch of records into *decided* and *pending* records.
Like a combiner, it runs before the shuffle and repeatedly after it, so records for a hot key never
accumulate. Records still pending at the end of a bucket are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from dockroutes.llm.arrays import binary_array, run_start_mask
from dockroutes.llm.corpus import bucket_count
from dockroutes.session import overridden
from dockroutes.storage.scratch import materialize

Records = dict[str, np.ndarray]

# Resolving a batch takes about six times the memory of the records themselves.
BYTES_AT_ONCE = 1 << 24
PASSES = 2
# A task's shuffle output depends on its input row order. If a retry produces different output,
# these settings make Spark rerun all downstream tasks instead of mixing the two attempts.
CHECKED_RETRIES = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def take(records: Records, indexer: np.ndarray) -> Records:
    """Select records by index array or boolean mask."""
    return {name: column[indexer] for name, column in records.items()}


def concat(*chunks: Records) -> Records:
    """Concatenate chunks of records."""
    return {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }


def split_singletons(records: Records) -> tuple[Records, Records]:
    """Split records into those with a unique ``key`` and those with a duplicate ``key``."""
    order = np.argsort(records["key"])
    run_starts = run_start_mask(records["key"][order])
    is_singleton = np.empty(len(order), bool)
    is_singleton[order] = run_starts & np.roll(run_starts, -1)
    return take(records, is_singleton), take(records, ~is_singleton)


def _coalesce_records(chunks: Iterable[Records], size: int) -> Iterator[Records]:
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk["key"])
        if count >= size:
            yield concat(*buffer)
            buffer, count = [], 0
    if count:
        yield concat(*buffer)


def _pack_records(
    records: Records, buckets: np.ndarray, dtypes: dict, decided: bool
) -> pa.RecordBatch:
    # A stable sort keeps each bucket's ids and offsets in runs that compress well.
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_starts = np.flatnonzero(run_start_mask(buckets[order]))
    columns = {
        "bucket": buckets[order[bucket_starts]],
        "decided": np.full(len(bucket_starts), decided),
    }
    for name, dtype in dtypes.items():
        values = records[name][order].astype(dtype, copy=False)
        columns[name] = binary_array(
            values, np.append(bucket_starts, len(order)) * values.itemsize
        )
    return pa.record_batch(columns)


def _unpack_records(rows: pa.RecordBatch, dtypes: dict) -> Records:
    return {
        name: np.frombuffer(b"".join(rows[name].to_pylist()), dtype)
        for name, dtype in dtypes.items()
    }


def resolve_records(
    rows: DataFrame,
    extract_records: Callable[[Iterator[pa.RecordBatch]], Iterable[Records]],
    resolve: Callable[[Records], tuple[Records, Records]],
    dtypes: dict[str, type],
    estimated_count: int,
    passes: int = PASSES,
) -> DataFrame:
    """Materialize the records that ``resolve`` marks as decided, out of about ``estimated_count``.

    ``dtypes`` maps each field to its NumPy type. The ``key`` field must initially be a 64-bit hash.
    Its high 32 bits select the bucket, so ``dtypes`` may keep only the low 32. Each pass rereads
    the input and handles a subset of the keys, so only one pass's shuffle is on disk at a time.
    """
    batch_size = BYTES_AT_ONCE // sum(
        np.dtype(dtype).itemsize for dtype in dtypes.values()
    )
    n_buckets = bucket_count(rows.sparkSession, estimated_count // passes, batch_size)

    def partition_records(
        pass_index: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = extract_records(batches)
        pass_chunks = (
            take(chunk, np.flatnonzero(chunk["key"] % passes == pass_index))
            for chunk in chunks
        )
        for records in _coalesce_records(pass_chunks, batch_size):
            decided, pending = resolve(records)
            hash_buckets = (pending["key"] >> 32 & 0xFFFFFFFF) % n_buckets
            uniform_buckets = np.linspace(
                0, n_buckets, len(decided["key"]), endpoint=False, dtype=np.int64
            )
            yield _pack_records(pending, hash_buckets, dtypes, decided=False)
            yield _pack_records(decided, uniform_buckets, dtypes, decided=True)

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = {name: np.empty(0, dtype) for name, dtype in dtypes.items()}
        for batch in batches:
            is_decided = batch["decided"].to_numpy(zero_copy_only=False)
            yield pa.record_batch(_unpack_records(batch.filter(is_decided), dtypes))
            decided, pending = resolve(
                concat(pending, _unpack_records(batch.filter(~is_decided), dtypes))
            )
            yield pa.record_batch(decided)

    packed_schema = ", ".join(
        ["bucket long", "decided boolean", *(f"{name} binary" for name in dtypes)]
    )
    output_schema = pa.schema(
        (name, pa.from_numpy_dtype(dtype)) for name, dtype in dtypes.items()
    )

    def run_pass(pass_index: int) -> DataFrame:
        bucketed = rows.mapInArrow(
            partial(partition_records, pass_index), packed_schema
        ).groupBy("bucket")
        return materialize(
            bucketed.applyInArrow(reduce_bucket, from_arrow_schema(output_schema))
        )

    with overridden(rows.sparkSession, CHECKED_RETRIES):
        return reduce(DataFrame.unionByName, map(run_pass, range(passes)))
