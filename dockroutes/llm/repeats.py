"""Deduplicate substrings across documents using the suffix order of a prefix-free parse.

Equal substrings share their first trigger, so the corpus suffix order splits into one independent
partition per trigger, and Spark processes these in parallel. The earliest document keeps its copy.

1. Parse the corpus and group phrases by closing trigger, shuffling only fingerprints. A phrase
   that occurs in an earlier document with the same continuation is a full repeat. This resolves
   the interior of every copied passage without sorting it.
2. Fetch the bytes for triggers that different documents still share. The suffix arrays of the
   dictionary and the parse give the corpus suffix order, in which equal substrings are adjacent.
3. Repartition hot triggers, which have too many distinct contexts for one task, by substring.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockroutes.llm import arrays
from dockroutes.llm.corpus import (
    ROW_KEY,
    bucket_count,
    columns_by_name,
    join_findings,
    select_keyed_texts,
    let,
)
from dockroutes.llm.prefix_free import PrefixFreeParser
from dockroutes.llm.sieve import (
    Records,
    concat,
    resolve_records,
    split_singletons,
    take,
)
from dockroutes.operators.skew import prepare_skew_join_lookup
from dockroutes.storage.scratch import (
    materialize_with_metrics,
    materialize_with_cleanup,
)

REPEAT_BYTES = 50
PHRASES_PER_SORT = 1 << 15
MAX_SORTED_PER_TRIGGER = 1 << 10

# A phrase occurrence represents the substrings that start from ``far`` to ``near`` bytes before its
# closing trigger. ``key`` hashes the trigger, and ``context`` hashes all bytes of those substrings.
PHRASE = {
    "key": np.int32,
    "context": np.int64,
    "doc_id": np.int64,
    "text_hash": np.int32,
    "trigger": np.int32,
    "far": np.int8,
    "near": np.int8,
    "state": np.int8,
}
# A witness is a marker, not an occurrence. It signals that records with its trigger need sorting.
FIRST_SEEN, REPEATED, WITNESS = 0, 1, 2
CONTEXTS = (
    "doc_id long, text_hash int, trigger int, far byte, near byte, context binary"
)


def _parse_phrases(
    batches: Iterator[pa.RecordBatch], parsing: PrefixFreeParser
) -> Iterator[Records]:
    """Yield phrase occurrences, parsing in fixed-size byte blocks regardless of text length."""
    length = parsing.length
    for batch in filter(len, batches):
        data, offsets = arrays.text_bytes(batch["text"])
        doc_ids, text_hashes = (batch[name].to_numpy() for name in ROW_KEY)
        key_order = np.lexsort((text_hashes, doc_ids))
        is_first_copy = np.empty(len(batch), bool)
        is_first_copy[key_order] = arrays.run_start_mask(
            doc_ids[key_order], text_hashes[key_order]
        )
        for start in range(0, len(data), arrays.PIECE_BYTES):
            base = max(start - length, 0)
            end = start + arrays.PIECE_BYTES
            block = data[base : end + length]
            triggers = parsing.triggers(block) + base
            row = np.searchsorted(offsets, triggers, "right") - 1
            first = np.maximum(np.append(base, triggers + 1)[:-1], offsets[row])
            last = np.minimum(triggers, offsets[row + 1] - length)
            valid = (
                (first <= last)
                & (start <= triggers)
                & (triggers < end)
                & is_first_copy[row]
            )
            triggers = triggers[valid]
            row = row[valid]
            first = first[valid]
            last = last[valid]
            widths = np.full(len(triggers), parsing.trigger_bytes)
            yield {
                "key": arrays.hash_spans(block, triggers - base, widths).view(np.int64),
                "context": arrays.hash_spans(
                    block, first - base, last - first + length
                ),
                "doc_id": doc_ids[row],
                "text_hash": text_hashes[row],
                "trigger": (triggers - offsets[row]).astype(np.int32),
                "far": (triggers - first).astype(np.int8),
                "near": (triggers - last).astype(np.int8),
                "state": np.full(len(triggers), FIRST_SEEN, np.int8),
            }


def _resolve_phrases(phrases: Records) -> tuple[Records, Records]:
    """Resolve full repeats, and first occurrences whose trigger appears in multiple documents."""
    singletons, matched = split_singletons(phrases)
    matched = take(
        matched, np.lexsort((matched["state"], matched["context"], matched["key"]))
    )
    is_witness = matched["state"] == WITNESS
    context_starts = arrays.run_start_mask(
        matched["key"], matched["context"], matched["state"]
    )
    min_doc_id = arrays.reduce_over_runs(np.minimum, matched["doc_id"], context_starts)
    is_repeat = (matched["doc_id"] > min_doc_id) & ~is_witness
    matched["state"][is_repeat] = REPEATED

    trigger_starts = arrays.run_start_mask(matched["key"])
    is_cross_doc = is_witness | (
        min_doc_id > arrays.reduce_over_runs(np.minimum, min_doc_id, trigger_starts)
    )
    needs_sort = arrays.reduce_over_runs(np.logical_or, is_cross_doc, trigger_starts)
    witnesses = take(matched, needs_sort & trigger_starts)
    witnesses["state"][:] = WITNESS
    pending = concat(singletons, witnesses, take(matched, ~needs_sort & ~is_repeat))
    return take(matched, (needs_sort | is_repeat) & ~is_witness), pending


def _extract_contexts(
    batches: Iterator[pa.RecordBatch], parsing: PrefixFreeParser
) -> Iterator[pa.RecordBatch]:
    """Extract the context bytes for each entry in a row's ``phrases`` from its text."""
    for batch in filter(len, batches):
        data, offsets = arrays.text_bytes(batch["text"])
        phrases = pa.RecordBatch.from_struct_array(batch["phrases"].flatten())
        rows = arrays.segment_ids(batch["phrases"].value_lengths().to_numpy())
        for start in range(0, len(phrases), PHRASES_PER_SORT):
            chunk = slice(start, start + PHRASES_PER_SORT)
            trigger, far, near = (
                column.to_numpy().astype(int) for column in phrases[chunk].columns
            )
            contexts = parsing.contexts(data, offsets[rows[chunk]] + trigger, far, near)
            context_offsets = np.arange(len(contexts) + 1) * contexts.shape[1]
            keys = [batch[name].take(rows[chunk]) for name in ROW_KEY]
            columns = [
                *keys,
                *phrases[chunk].columns,
                arrays.binary_array(contexts, context_offsets),
            ]
            yield pa.record_batch(
                columns, names=[*ROW_KEY, *phrases.schema.names, "context"]
            )


def _find_repeats_by_suffix_order(
    phrases: pa.Table, parsing: PrefixFreeParser
) -> pa.Table:
    """Find the span of each phrase occurrence covered by substrings from earlier documents."""
    doc_id, trigger, far, near = (
        phrases[name].to_numpy().astype(int)
        for name in ("doc_id", "trigger", "far", "near")
    )
    contexts = arrays.text_bytes(phrases["context"].combine_chunks())[0].reshape(
        len(phrases), -1
    )
    order = parsing.corpus_order(contexts, far, near)
    suffix_doc_ids = doc_id[order.occurrence]
    is_repeat = suffix_doc_ids > arrays.reduce_over_runs(
        np.minimum, suffix_doc_ids, order.begins
    )

    # All substrings of one occurrence overlap, so the two outermost repeats bound a single span.
    farthest = np.full(len(phrases), -1)
    nearest = far.copy()
    np.maximum.at(farthest, order.occurrence[is_repeat], order.distance[is_repeat])
    np.minimum.at(nearest, order.occurrence[is_repeat], order.distance[is_repeat])
    spans = phrases.select([*ROW_KEY, "trigger"])
    spans = spans.append_column("far", [farthest]).append_column("near", [nearest])
    return spans.filter(farthest >= 0)


def _explode_phrase_strings(
    batches: Iterator[pa.RecordBatch], parsing: PrefixFreeParser
) -> Iterator[Records]:
    """Explode phrase occurrences into one record per substring, keyed by a hash of its bytes."""
    for batch in filter(len, batches):
        data, offsets = arrays.text_bytes(batch["context"])
        far, near = (batch[name].to_numpy().astype(int) for name in ("far", "near"))
        row, distance = arrays.segment_ids(far - near + 1), arrays.concat_ranges(
            near, far - near + 1
        )
        starts = offsets[row] + parsing.reach - distance
        lengths = np.full(len(row), parsing.length)
        yield {
            "key": arrays.hash_spans(data, starts, lengths).view(np.int64),
            "context": arrays.hash_spans(data, starts + 1, lengths - 1),
            **{name: batch[name].to_numpy()[row] for name in (*ROW_KEY, "trigger")},
            "far": distance.astype(np.int8),
            "near": distance.astype(np.int8),
            "state": np.full(len(row), FIRST_SEEN, np.int8),
        }


def _resolve_strings(strings: Records) -> tuple[Records, Records]:
    """Apply :func:`_resolve_phrases` and merge each phrase occurrence's repeats into one record."""
    decided, pending = _resolve_phrases(strings)
    repeats = take(decided, decided["state"] == REPEATED)
    repeats = take(
        repeats, np.lexsort([repeats[name] for name in ("trigger", *ROW_KEY)])
    )
    run_starts = arrays.run_start_mask(
        *(repeats[name] for name in ("trigger", *ROW_KEY))
    )
    repeats["far"] = arrays.reduce_over_runs(np.maximum, repeats["far"], run_starts)
    repeats["near"] = arrays.reduce_over_runs(np.minimum, repeats["near"], run_starts)
    return take(repeats, run_starts), pending


def _find_repeats_by_string(
    phrases: DataFrame, count: int, parsing: PrefixFreeParser
) -> DataFrame:
    """Find the same spans as :func:`_find_repeats_by_suffix_order`, bucketing by substring hash."""
    explode_strings = partial(_explode_phrase_strings, parsing=parsing)
    dtypes = PHRASE | {"key": np.int64}
    return resolve_records(
        phrases,
        explode_strings,
        _resolve_strings,
        dtypes,
        count * (parsing.reach + 1),
        passes=1,
    )


def _find_partial_repeats(
    texts: DataFrame, candidates: DataFrame, parsing: PrefixFreeParser
) -> DataFrame:
    phrases_by_doc = candidates.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("trigger", "far", "near")).alias("phrases")
    )
    contexts = texts.join(
        prepare_skew_join_lookup(phrases_by_doc), list(ROW_KEY)
    ).mapInArrow(partial(_extract_contexts, parsing=parsing), CONTEXTS)
    trigger_text = F.substring("context", parsing.reach + 1, parsing.trigger_bytes)
    phrases, metrics = materialize_with_metrics(contexts, phrases=F.count("*"))
    phrases = phrases.withColumn("key", F.xxhash64(trigger_text))
    hot_keys, hot_key_metrics = materialize_with_metrics(
        phrases.groupBy("key").count().filter(F.col("count") > MAX_SORTED_PER_TRIGGER),
        phrases=F.sum("count"),
    )

    def find_bucket_repeats(bucket: pa.Table) -> pa.Table:
        return _find_repeats_by_suffix_order(bucket, parsing)

    n_buckets = bucket_count(texts.sparkSession, metrics["phrases"], PHRASES_PER_SORT)
    suffix_repeats = (
        phrases.join(hot_keys, "key", "left_anti")
        .withColumn("key", F.pmod("key", F.lit(n_buckets)))
        .groupBy("key")
        .applyInArrow(
            find_bucket_repeats,
            "doc_id long, text_hash int, trigger int, far long, near long",
        )
    )
    if not hot_key_metrics["phrases"]:
        return suffix_repeats
    hot_key_phrases = phrases.join(hot_keys, "key", "left_semi")
    hot_key_repeats = _find_repeats_by_string(
        hot_key_phrases, hot_key_metrics["phrases"], parsing
    )
    return suffix_repeats.unionByName(hot_key_repeats.select(*suffix_repeats.columns))


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given their independently sorted starts and ends."""
    run_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    run_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _compute_spans(texts: DataFrame, parsing: PrefixFreeParser) -> DataFrame:
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    estimated_count = 2 * total_bytes // parsing.grams
    phrases = resolve_records(
        texts,
        partial(_parse_phrases, parsing=parsing),
        _resolve_phrases,
        PHRASE,
        estimated_count,
    )
    partial_repeats = _find_partial_repeats(
        texts, phrases.filter(F.col("state") == FIRST_SEEN), parsing
    )
    full_repeats = phrases.filter(F.col("state") == REPEATED).select(
        *partial_repeats.columns
    )

    # Pack each span into one long for aggregation: start in the high 32 bits, end in the low 32.
    start = F.col("trigger") - F.col("far")
    end = F.col("trigger") - F.col("near") + parsing.length
    packed_spans = F.collect_set(F.shiftleft(start, 32) + end).alias("spans")
    starts = F.sort_array(F.transform("spans", lambda span: F.shiftright(span, 32)))
    ends = F.sort_array(F.transform("spans", lambda span: span.bitwiseAND(0xFFFFFFFF)))
    merged_spans = let(
        starts, lambda sorted_starts: let(ends, partial(_merge_spans, sorted_starts))
    )
    return (
        full_repeats.unionByName(partial_repeats)
        .groupBy(*ROW_KEY)
        .agg(packed_spans)
        .withColumn("spans", merged_spans)
    )


def find_repeated_spans(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``spans`` for documents repeating an earlier one's text.

    A span ``[start, end)`` is a maximal run of UTF-8 bytes, each covered by a ``length``-byte
    substring that also occurs in a document with a smaller id. Substrings are matched against the
    original input and never cross document boundaries. Rows with the same id are not deduplicated
    against each other, and rows with a null id are ignored. Whole phrases are matched by 64-bit
    fingerprints.
    """
    parsing = PrefixFreeParser(length)
    texts = select_keyed_texts(docs).filter(F.col("doc_id").isNotNull())
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _compute_spans(texts, parsing)
    )


def _iter_retained_segments(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, row_spans in zip(texts.cast(pa.binary()), spans.to_pylist()):
        data = text.as_py() or b""
        offsets = [
            0,
            *(offset for span in row_spans or () for offset in span.values()),
            len(data),
        ]
        yield [data[start:end] for start, end in zip(offsets[::2], offsets[1::2])]


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [b"".join(segments) for segments in _iter_retained_segments(texts, spans)],
        pa.binary(),
    )


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    decode = partial(bytes.decode, errors="ignore")
    decoded = [
        "".join(map(decode, segments))
        for segments in _iter_retained_segments(texts, spans)
    ]
    return pa.array(
        decoded, pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )


def compute_span_removals(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, repeated ``spans`` and remaining ``kept`` bytes."""
    texts = select_keyed_texts(docs)
    return texts.join(find_repeated_spans(docs, length), list(ROW_KEY), "left").select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.arrow_udf(_remove_spans_as_bytes, "binary")("text", "spans").alias("kept"),
    )


def remove_repeated_spans(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``, keeping all rows.

    A character that is only partly inside a span is removed entirely. Null text stays null.
    """
    repeats = find_repeated_spans(docs, length)
    deduplicated_text = F.arrow_udf(_remove_spans_as_text, "string")(
        docs["text"], repeats["spans"]
    ).alias("text")
    columns = columns_by_name(docs) | {"text": deduplicated_text}
    return join_findings(docs, repeats, "left").select(*columns.values())
