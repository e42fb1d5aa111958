import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockroutes.llm import arrays, queries, repeats, sieve
from dockroutes.llm.prefix_free import PrefixFreeParser
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_random_text,
    load_sample_rows,
)
from tests.support import assert_same_rows, data_dir


def brute_force_substring_dedup(rows, length):
    """Yield each row's ID, size, removed spans and remaining bytes, using a full substring index."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_substring = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for offset in range(len(data) - length + 1):
            first_doc_by_substring.setdefault(data[offset : offset + length], doc_id)
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_substring[data[offset : offset + length]] < doc_id
            ):
                removal_mask[offset : offset + length] = b"\1" * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [
            (run[0], run[-1] + 1) for run in runs
        ], remaining_bytes


def make_edge_case_rows():
    """Build edge-case rows, including duplicates, shifted overlaps, periodic text and a two-letter alphabet."""
    rng = random.Random(1)
    source = generate_random_text(rng, 400)
    line = generate_random_text(rng, 12)
    texts = [
        *EDGE_CASE_TEXTS,
        source,
        source,
        source * 60,
        "a" * 300,
        "a" * 50,
        "a" * 49,
        "ab" * 200,
    ]
    texts += ["\0" * 120, "x" + "\0" * 70, "ba" * 40]
    texts += [apply_random_edits(rng, source, rng.randrange(30)) for _ in range(15)]
    texts += [
        f"<{source[offset : offset + rng.randint(40, 56)]}>"
        for offset in range(0, 1500, 17)
    ]
    texts += [
        f"{generate_random_text(rng, 3)} {line} {generate_random_text(rng, 3)}"
        for _ in range(60)
    ]
    texts += [
        "".join(rng.choices("ab", [9, 1], k=rng.randrange(400))) for _ in range(30)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [*rows, *rows[8:30], (None, source), (-900, line * 3), (-900, line * 2)]


@pytest.mark.parametrize("length, per_trigger", [(50, 1000), (50, 5), (13, 40)])
def test_span_removals_match_brute_force(spark, monkeypatch, length, per_trigger):
    monkeypatch.setattr(repeats, "MAX_SORTED_PER_TRIGGER", per_trigger)
    monkeypatch.setattr(sieve, "BYTES_AT_ONCE", 46_500)
    monkeypatch.setattr(arrays, "PIECE_BYTES", 1001)
    rows = make_edge_case_rows()
    removals = repeats.compute_span_removals(
        create_documents_df(spark, rows), length
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, [*map(tuple, row.spans)], bytes(row.kept))
        for row in removals
    ]
    assert_same_rows(actual, brute_force_substring_dedup(rows, length))


@settings(deadline=None, database=None)
@given(st.text("\0ab", min_size=60, max_size=300), st.integers(8, 60))
def test_corpus_order_matches_sorted_substrings(text, length):
    parser = PrefixFreeParser(length)
    data = np.frombuffer(text.encode(), np.uint8)
    triggers = parser.triggers(data)
    first = np.append(0, triggers[:-1] + 1)
    last = np.minimum(triggers, len(data) - length)
    triggers, max_distance, min_distance = (
        a[first <= last] for a in (triggers, triggers - first, triggers - last)
    )
    order = parser.corpus_order(
        parser.contexts(data, triggers, max_distance, min_distance),
        max_distance,
        min_distance,
    )

    substrings = [
        text[offset : offset + length]
        for offset in triggers[order.occurrence] - order.distance
    ]
    assert substrings == sorted(
        text[offset : offset + length] for offset in range(len(text) - length + 1)
    )
    assert order.begins.tolist() == [
        a != b for a, b in zip(substrings, [None, *substrings])
    ]


def test_span_removal_preserves_schema_and_drops_partial_utf8_characters(spark):
    shared_text = "0123456789" * 5
    docs_df = create_documents_df(
        spark, [(1, f"{shared_text}é"), (2, f"before {shared_text}è after"), (3, None)]
    )
    cleaned_df = repeats.remove_repeated_spans(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [(1, f"{shared_text}é"), (2, "before  after"), (3, None)]
    assert_same_rows(cleaned_df.select("doc_id", "text"), expected)


def test_repeat_removal_query_matches_brute_force_on_sample_data(spark):
    rows = [(row["doc_id"], row["text"]) for row in load_sample_rows("documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in brute_force_substring_dedup(
            rows, 50
        )
    ]
    assert_same_rows(queries.repeat_removal(spark, data_dir("sf0.01")), expected)
