import random

from dockroutes.llm import queries
from dockroutes.llm.license_templates import NOTICES
from dockroutes.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_documents_sql,
    create_documents_df,
    get_physical_plan,
    generate_random_text,
    load_sample_rows,
)
from tests.support import assert_same_rows, data_dir


def get_license_labels(spark, texts):
    results = (
        scan_licenses(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [(row.labels, row.score) for row in results]


def test_positions_are_word_offsets_and_case_folding_is_ascii_only(spark):
    rows = [
        (1, "MIT-License; see the Apache\n\tLICENSE (mit_license)"),
        (2, "general public general public license"),
        (3, "MİT license, émit license, mit license, mit licenses, license mit"),
        (None, "mit license"),
        (4, None),
        (4, None),
    ]
    expected = [
        (1, 8, 3, 0, 6, "apache,mit", "apache,mit", 0.5),
        (2, 5, 1, 2, 2, "gpl", "gpl", 0.5),
        (3, 9, 0, None, None, "", "", 0.0),
        (None, 2, 1, 0, 0, "mit", "mit", 0.5),
        *[(4, 0, 0, None, None, "", "", 0.0)] * 2,
    ]
    assert_same_rows(scan_licenses(create_documents_df(spark, rows)), expected)


def test_detects_and_labels_every_notice_in_block_comments(spark):
    rng = random.Random(1)
    wrapped_notices = [
        notice.text.upper().replace(" ", "\n * ", 3) for notice in NOTICES
    ]
    actual = get_license_labels(
        spark,
        [f"{generate_random_text(rng, 30)} /* {text} */" for text in wrapped_notices],
    )
    combined_labels = {"lgpl": "gpl,lgpl", "agpl": "agpl,gpl"}
    assert actual == [
        (combined_labels.get(notice.label, notice.label), 1.0) for notice in NOTICES
    ]


def test_edits_lower_score_and_missing_key_phrase_prevents_match(spark):
    bsd_notice = next(notice.text for notice in NOTICES if notice.label == "bsd")
    # The notice is intentionally modified for this test.
    reworded, truncated, negated, reordered = get_license_labels(
        spark,
        [
            bsd_notice.replace("provided that", "so long as"),
            bsd_notice.removeprefix("Redistribution and use "),
            bsd_notice.replace("are permitted", "are not permitted"),
            " ".join(sorted(bsd_notice.split())),
        ],
    )
    assert (
        reworded[0] == truncated[0] == "bsd"
        and 0.6 < min(reworded[1], truncated[1]) < 1
    )
    assert negated == reordered == ("", 0.0)


def test_scan_matches_sql_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "Released under the MIT License. " * 20_000]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    assert_matches_documents_sql(
        scan_licenses(create_documents_df(spark, rows)),
        rows,
        queries.LICENSE_MENTIONS_SQL,
    )


def test_query_matches_sql_without_shuffles_or_python_udfs(spark):
    actual_df = queries.license_scan(spark, data_dir("sf0.01"))
    plan = get_physical_plan(actual_df.filter("labels != ''"))
    assert plan.count("regexp_extract_all") == 1
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    assert_matches_documents_sql(
        actual_df, load_sample_rows("documents"), queries.LICENSE_MENTIONS_SQL
    )
