"""Count the tokens in each field or section of a document.

Encoding sections separately would produce different tokens from those a model sees. Instead, the
full text is encoded once and the tokens' character spans are interval-joined to the sections. Both
are sorted and stored in the same row, so this is a task-local merge join with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockroutes.llm import arrays
from dockroutes.llm.bpe import BYTES_AT_ONCE, Codec, shared_codec
from dockroutes.llm.corpus import let, or_empty

# How to allocate a token that spans several sections: to the section with the largest character
# overlap (ties go to the earliest), to the first section, or to the last.
ALLOCATION_RULES = ("majority", "first", "last")
COUNTS_SCHEMA = (
    "doc_id long, section_no long, section string, char_start long, char_end long, "
    "n_tokens long, n_crossing long, doc_tokens long"
)


def _section(name: Column, text: Column) -> Column:
    return F.struct(name.alias("name"), text.alias("text"))


def line_sections(text: Column | str = "text") -> Column:
    """Split text into one section per line, named ``line`` or ``blank``, keeping line endings."""
    return F.transform(
        F.split(or_empty(text), r"(?<=\n)(?!\z)"),
        lambda line: _section(
            F.when(line.rlike(r"\S"), "line").otherwise("blank"), line
        ),
    )


def field_sections(*columns: str, separator: str = "\n") -> Column:
    """Build a section named after each column, with ``separator`` sections between if non-empty."""
    sections = []
    for name in columns:
        if sections and separator:
            sections.append(_section(F.lit("separator"), F.lit(separator)))
        sections.append(_section(F.lit(name), F.col(name)))
    return F.array(*sections)


def allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each section's token count and how many of those tokens cross its boundaries.

    Tokens are sorted spans ``[start, end)``. Consecutive ``offsets`` delimit the sections.
    """
    section_starts = offsets[:-1]
    section_ends = offsets[1:]
    overlap_start = np.searchsorted(ends, section_starts, "right")
    overlap_stop = np.searchsorted(starts, section_ends)
    contained_start = np.searchsorted(starts, section_starts)
    contained_stop = np.maximum(
        np.searchsorted(ends, section_ends, "right"), contained_start
    )

    counts = np.concatenate(
        [contained_start - overlap_start, overlap_stop - contained_stop]
    )
    counts *= np.tile(section_starts < section_ends, 2)
    token_idx = arrays.concat_ranges(
        np.concatenate([overlap_start, contained_stop]), counts
    )
    section_idx = arrays.segment_ids(counts) % len(section_starts)
    overlap_chars = np.minimum(ends[token_idx], section_ends[section_idx])
    overlap_chars -= np.maximum(starts[token_idx], section_starts[section_idx])
    sort_key = {"majority": -overlap_chars, "first": section_idx, "last": -section_idx}[
        rule
    ]
    order = np.lexsort((section_idx, sort_key, token_idx))
    assigned_sections = section_idx[order][arrays.run_start_mask(token_idx[order])]
    n_crossing = np.bincount(assigned_sections, minlength=len(section_starts))
    return contained_stop - contained_start + n_crossing, n_crossing


def _count_batch_tokens(
    batch: pa.RecordBatch, codec: Codec, rule: str
) -> pa.RecordBatch:
    token_ids, token_offsets = arrays.list_values(codec.encode(batch["text"]))
    data = arrays.text_bytes(batch["text"])[0]
    byte_offsets = codec.byte_bounds(token_ids)
    # A token containing part of a multi-byte character spans the whole character.
    cumulative_chars = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)
    starts = cumulative_chars[byte_offsets[:-1]] - 1
    ends = cumulative_chars[byte_offsets[1:] - 1]

    lengths, doc_offsets = arrays.list_values(batch["lengths"])
    char_offsets = arrays.lengths_to_offsets(lengths)
    doc_idx = arrays.segment_ids(np.diff(doc_offsets))
    n_tokens, n_crossing = allocate_tokens(
        starts, ends, char_offsets.astype(np.int32), rule
    )
    doc_start = char_offsets[doc_offsets[doc_idx]]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "section_no": arrays.concat_ranges(0, np.diff(doc_offsets)),
            "section": batch["names"].flatten(),
            "char_start": char_offsets[:-1] - doc_start,
            "char_end": char_offsets[1:] - doc_start,
            "n_tokens": n_tokens,
            "n_crossing": n_crossing,
            "doc_tokens": np.diff(token_offsets)[doc_idx],
        }
    )


def count_tokens(
    docs: DataFrame,
    sections: Column | None = None,
    rule: str = "majority",
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return one row per section of each input row, with its character span and token count.

    ``sections`` is an array of ``(name, text)`` whose texts concatenate to the document; it
    defaults to :func:`line_sections`. Each token is allocated to exactly one section, so
    ``n_tokens`` sums to ``doc_tokens``. Tokens that cross a boundary are allocated by ``rule`` (one
    of ``ALLOCATION_RULES``) and also counted in ``n_crossing``. Null text is treated as empty, and
    a row without sections gets a single empty section with a null name.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(
            f"The rule must be one of {', '.join(ALLOCATION_RULES)}, not {rule}"
        )
    codec_factory = shared_codec(docs.sparkSession, tokenizer_file)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_factory()
        return (
            _count_batch_tokens(batch, codec, rule)
            for batch in arrays.split_batches(batches, BYTES_AT_ONCE)
        )

    placeholder = F.array(_section(F.lit(None).cast("string"), F.lit("")))
    resolved_sections = let(
        line_sections() if sections is None else sections,
        lambda arr: F.when(F.size(arr) > 0, arr).otherwise(placeholder),
    )
    texts = F.transform("parts.text", lambda text: F.make_valid_utf8(or_empty(text)))
    return (
        docs.select(F.col("doc_id").cast("long"), resolved_sections.alias("parts"))
        .select("doc_id", F.col("parts.name").alias("names"), texts.alias("texts"))
        .select(
            "doc_id",
            "names",
            F.transform("texts", F.length).alias("lengths"),
            F.array_join("texts", "").alias("text"),
        )
        .mapInArrow(count_partition, COUNTS_SCHEMA)
    )
