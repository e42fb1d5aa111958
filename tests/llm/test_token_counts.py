import random
import re
from itertools import accumulate, pairwise

import pytest
from tokenizers import Tokenizer

from dockroutes.llm import queries
from dockroutes.llm.token_counts import ALLOCATION_RULES, count_tokens, field_sections
from dockroutes.schemas import LONG, TEXT, build_schema
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    generate_random_text,
    load_sample_rows,
    get_tokenizer_path,
)
from tests.support import assert_same_rows, data_dir, create_df

FIELDS_SCHEMA = build_schema(doc_id=LONG, a=TEXT, b=TEXT, c=TEXT, d=TEXT)


def brute_force_token_counts(rows, rule):
    """Yield per-section token counts by checking every token's offsets against every section."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for doc_id, sections in rows:
        spans = list(pairwise(accumulate(map(len, sections), initial=0)))
        counts = [[0, 0] for _ in spans]
        offsets = tokenizer.encode("".join(sections)).offsets
        for start, end in offsets:
            overlaps = {
                index: min(end, span_end) - max(start, span_start)
                for index, (span_start, span_end) in enumerate(spans)
            }
            candidates = [index for index, overlap in overlaps.items() if overlap > 0]
            assigned_section = {
                "first": candidates[0],
                "last": candidates[-1],
                "majority": max(candidates, key=overlaps.get),
            }[rule]
            counts[assigned_section][0] += 1
            counts[assigned_section][1] += len(candidates) > 1
        for index, (span, count) in enumerate(zip(spans, counts)):
            yield doc_id, index, *span, *count, len(offsets)


def split_lines(text):
    return re.findall(r"[^\n]*\n|[^\n]+", text or "") or [""]


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_token_counts_match_brute_force_for_random_field_boundaries(spark, rule):
    rng, rows = random.Random(1), []
    for doc_id in range(300):
        text = "".join(
            rng.choices([" information", "😀", "é", " the", "\n\n", "中文"], k=4)
        )
        boundaries = sorted(rng.choices(range(len(text) + 1), k=3))
        rows.append(
            (
                doc_id,
                [text[start:end] for start, end in pairwise([0, *boundaries, None])],
            )
        )
    docs_df = create_df(
        spark,
        FIELDS_SCHEMA,
        [(n, *(field or None for field in fields)) for n, fields in rows],
    )
    counts_df = count_tokens(docs_df, field_sections(*"abcd", separator=""), rule)
    assert_same_rows(counts_df.drop("section"), brute_force_token_counts(rows, rule))


def test_space_separator_is_part_of_next_word_token(spark):
    docs_df = create_df(spark, FIELDS_SCHEMA, [(1, "Hello", "world")])
    counts_df = count_tokens(docs_df, field_sections("a", "b", separator=" "))
    expected = [("a", 1, 0), ("separator", 0, 0), ("b", 1, 1)]
    assert_same_rows(counts_df.select("section", "n_tokens", "n_crossing"), expected)


def test_counts_tokens_per_line_for_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n\nb\n",
        "\n",
        generate_random_text(random.Random(2), 50_000),
    ]
    rows = [*enumerate(texts), (4, "x"), (None, "no id")]
    counts_df = count_tokens(create_documents_df(spark, rows)).drop("section")
    assert_same_rows(
        counts_df,
        brute_force_token_counts(
            [(n, split_lines(text)) for n, text in rows], "majority"
        ),
    )


def test_section_token_counts_query_matches_brute_force_without_shuffle(spark):
    rows = [
        (row["doc_id"], split_lines(row["text"]))
        for row in load_sample_rows("documents", "sf0.001")
    ]
    counts_df = queries.section_token_counts(spark, data_dir("sf0.001"))
    assert "Exchange" not in get_physical_plan(counts_df)
    assert_same_rows(
        counts_df.drop("section"), brute_force_token_counts(rows, "majority")
    )
