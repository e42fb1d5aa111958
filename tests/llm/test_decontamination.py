"""Tests for benchmark decontamination. All items are synthetic except those from the sample table."""

import random
import re

import numpy as np
import pytest

from dockroutes.llm import decontamination, queries
from dockroutes.llm.wand import BlockMaxIndex
from dockroutes.schemas import LONG, TEXT, build_schema
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_random_text,
    load_sample_rows,
)
from tests.support import assert_same_rows, data_dir, create_df

ITEMS_SCHEMA = build_schema(item_id=LONG, question=TEXT, answer=TEXT)


@pytest.mark.parametrize("threshold", [1, 150, 400, 10**6])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(threshold)
    impacts = rng.integers(1, 100, (500, 400)) * (
        rng.random((500, 400)) < 1 / np.arange(1, 401)
    )
    impacts = impacts[:, impacts.any(axis=0)]
    query_terms = rng.random((300, impacts.shape[1])) < rng.random((300, 1)) ** 4
    entries, terms = np.nonzero(impacts)
    index = BlockMaxIndex.of(terms, entries, impacts[entries, terms])

    scores = query_terms @ impacts.T
    expected = [
        [*pair, scores[*pair]] for pair in np.argwhere(scores >= threshold).tolist()
    ]
    assert (
        sorted(index.search(*np.tile(np.nonzero(query_terms), 2), threshold).tolist())
        == expected
    )


@pytest.mark.parametrize("words_per_shard", [1_000_000, 700])
def test_flags_leaks_at_any_offset_without_false_positives(
    spark, monkeypatch, words_per_shard
):
    monkeypatch.setattr(decontamination, "WORDS_PER_SHARD", words_per_shard)
    rng = random.Random(1)
    question = generate_random_text(rng, 20)
    long_answer = generate_random_text(rng, 300)
    items = [
        (1, question, "blue"),
        (2, "Who built dock nine?", "Nobody"),
        (3, None, long_answer),
    ]
    items += [
        items[0],
        (4, None, None),
        (5, "yes", ""),
        (None, generate_random_text(rng, 12), None),
    ]
    items += [
        (10 + n, generate_random_text(rng, 20), generate_random_text(rng, 3))
        for n in range(50)
    ]
    exact_leaks = [
        f"{generate_random_text(rng, offset)} {question} blue {generate_random_text(rng, 9)}"
        for offset in (*range(130), 60_000)
    ]
    edge_case_leaks = {
        f"“{question}”".upper().replace(" ", " —\n"): [(1, 1.0, 0.0)],
        f"who built dock nine: nobody! {question}": [(1, 1.0, 0.0), (2, 1.0, 1.0)],
        " ".join(long_answer.split()[30:270]): [(3, None, 0.8)],
        items[6][1]: [(None, 1.0, None)],
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        " ".join(sorted(question.split())),
        "blue yes",
        "Who built dock nine?",
    ]
    expected_leaks = (
        dict.fromkeys(exact_leaks, [(1, 1.0, 1.0)])
        | edge_case_leaks
        | dict.fromkeys(clean_texts, [])
    )
    rows = [
        *enumerate(expected_leaks),
        (0, exact_leaks[0]),
        (0, "blue yes"),
        (None, exact_leaks[1]),
    ]

    flagged_df = decontamination.flag_leaks(
        create_documents_df(spark, rows), create_df(spark, ITEMS_SCHEMA, items)
    )
    assert_same_rows(
        [
            (*row[:2], [(leak.item_id, *leak[2:]) for leak in row.leaks])
            for row in flagged_df.collect()
        ],
        [
            (doc_id, bool(expected_leaks[text]), expected_leaks[text])
            for doc_id, text in rows
        ],
    )


def test_drops_edited_benchmark_items_and_preserves_clean_rows(spark):
    rng = random.Random(2)
    items = [
        (n, generate_random_text(rng, 40), generate_random_text(rng, 5))
        for n in range(30)
    ]
    clean_rows = [(n, generate_random_text(rng, 100)) for n in (1, 1, None)] + [
        (2, None)
    ]
    docs_df = create_documents_df(
        spark,
        clean_rows + [(n, apply_random_edits(rng, f"{q} {a}", 3)) for n, q, a in items],
    )
    decontaminated_df = decontamination.drop_contaminated_docs(
        docs_df, create_df(spark, ITEMS_SCHEMA, items)
    )
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert_same_rows(decontaminated_df.select("doc_id", "text"), clean_rows)
    assert (
        decontamination.drop_contaminated_docs(
            docs_df, create_df(spark, ITEMS_SCHEMA, [])
        ).count()
        == 34
    )


def test_items_from_texts_uses_last_sentence_as_answer(spark):
    texts = [(1, "One. Two?\nThree. "), (2, "Only this."), (3, None)]
    items_df = decontamination.items_from_texts(
        create_df(spark, build_schema(item_id=LONG, text=TEXT), texts)
    )
    assert_same_rows(
        items_df, [(1, "One. Two?\n", "Three. "), (2, "Only this.", ""), (3, "", "")]
    )


def test_query_flags_documents_sharing_a_10_gram_with_benchmark(spark):
    def get_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(10))))

    benchmark_ngrams = set().union(
        *(get_ngrams(row["text"]) for row in load_sample_rows("benchmark"))
    )
    expected = [
        (row["doc_id"], bool(get_ngrams(row["text"]) & benchmark_ngrams))
        for row in load_sample_rows("documents")
    ]
    actual_df = queries.benchmark_leaks(spark, data_dir("sf0.01"))
    assert_same_rows(actual_df.select("doc_id", "contaminated"), expected)
