import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockroutes.llm import quality, quantiles, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_documents_sql,
    create_documents_df,
    get_physical_plan,
    generate_random_text,
    load_sample_rows,
)
from tests.support import assert_same_rows, data_dir


def test_repetition_metrics_match_hand_computed_values(spark):
    ngram = "a b c d e f g h"
    rows = [
        (1, f"{ngram} x {ngram} y"),
        (2, "z " * 8),
        (3, "z " * 9),
        (4, "a#\n \n \na#\na# \na#"),
    ]
    metrics_df = quality.measure(create_documents_df(spark, rows))
    expected = [(1, 18, 16, 0, 0), (2, 8, 0, 0, 0), (3, 9, 9, 0, 0), (4, 4, 0, 2, 4)]
    columns = "doc_id", "n_words", "n_repeat_words", "n_dup_lines", "n_symbols"
    assert_same_rows(metrics_df.select(*columns), expected)
    assert (
        "Python" not in get_physical_plan(metrics_df)
        and get_physical_plan(metrics_df).count("array_distinct") == 2
    )


def test_metrics_match_sql_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(rng, 30_000) * 2,
        generate_random_text(rng, 19),
        generate_random_text(rng, 20),
    ]
    texts += [
        "".join(rng.choices(["a ", "é\n", "$\v"], [8, 2, 1], k=n)) for n in range(80)
    ]
    rows = list(enumerate(texts))
    assert_matches_documents_sql(
        quality.measure(create_documents_df(spark, rows)),
        rows,
        queries.QUALITY_MEASURES_SQL,
    )


def test_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    original_window_hashes = quality._window_hashes
    monkeypatch.setattr(
        quality,
        "_window_hashes",
        lambda words: F.transform(original_window_hashes(words), lambda x: x % 2),
    )
    rng = random.Random(4)
    repeated_text = generate_random_text(rng, 11)
    rows = [
        (1, generate_random_text(rng, 300)),
        (2, f"{repeated_text} {generate_random_text(rng, 50)} {repeated_text}"),
    ]
    metrics_df = quality.measure(create_documents_df(spark, rows))
    assert_same_rows(metrics_df.select("doc_id", "n_repeat_words"), [(1, 0), (2, 22)])


def test_sketches_merge_exactly_and_stay_within_relative_error(spark):
    values = np.append(np.random.default_rng(2).lognormal(0, 3, 5000), [0.0] * 1000)
    keyed_rows = [(n % 7, x) for n, x in enumerate(values.tolist())]
    df = spark.createDataFrame(keyed_rows, "k int, x double")
    merged_df = quantiles.merge(quantiles.build_sketches(df, ["k"], "x"), [])
    assert (
        merged_df.collect()
        == quantiles.build_sketches(df.repartition(5), [], "x").collect()
    )
    probabilities = [0, 0.1, 0.25, 0.5, 0.99, 1]
    actual = merged_df.select(
        *(quantiles.quantile(F.col("sketch"), p) for p in probabilities)
    ).first()
    expected = np.quantile(values, probabilities, method="inverted_cdf")
    assert list(actual) == pytest.approx(expected, rel=quantiles.RELATIVE_ERROR)


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark):
    rng = random.Random(3)

    def generate_code_text():
        return generate_random_text(rng, 40).replace(" ", "& ", 20)

    baseline_rows = [
        (0, generate_random_text(rng, 40), "en", "news") for _ in range(200)
    ]
    baseline_rows += [
        (0, generate_code_text(), lang, "code")
        for lang in ("de", None)
        for _ in range(25)
    ]
    spam_rows = [(1, generate_code_text(), "en", "news")] * 500
    candidate_rows = [
        (2, generate_code_text(), "de", "tiny"),
        (3, generate_code_text(), "en", "tiny"),
        (4, generate_code_text(), "xx", None),
        (5, generate_random_text(rng, 40), "xx", None),
        (5, None, "xx", None),
        (
            6,
            " ".join(f"{word} " * 5 for word in generate_random_text(rng, 8).split()),
            "en",
            "news",
        ),
        (None, generate_code_text(), None, "code"),
        (None, generate_code_text(), "en", "news"),
    ]
    docs_df = create_documents_df(spark, baseline_rows + spam_rows + candidate_rows)
    filtered_df = quality.drop_low_quality_docs(docs_df, min_texts=20)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select(docs_df.columns[:4]), baseline_rows + candidate_rows[::3]
    )


def test_filter_avoids_shuffling_text_and_preserves_extra_columns(spark):
    rng = random.Random(5)
    clean_rows = [(n, generate_random_text(rng, 40), "en", "news") for n in range(30)]
    extra_columns = {
        name: F.lit(None) for name in ("identity", "lines", "hashes", "counts")
    }
    docs_df = create_documents_df(
        spark, [*clean_rows, (30, "short", "en", "news")]
    ).withColumns(extra_columns)
    filtered_df = quality.drop_low_quality_docs(docs_df)
    assert "partitioning" not in get_physical_plan(filtered_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(filtered_df.select(docs_df.columns[:4]), clean_rows)


def test_quality_verdicts_query_matches_sql_and_held_out_labels(spark):
    verdicts_df = queries.quality_verdicts(spark, data_dir("sf0.01"))
    assert_matches_documents_sql(
        verdicts_df, load_sample_rows("documents"), queries.QUALITY_MEASURES_SQL
    )
    label_by_doc_id = {
        row["doc_id"]: bool(row["quality"]) for row in load_sample_rows("labels")
    }
    rows = [row for row in verdicts_df.collect() if row.doc_id in label_by_doc_id]
    assert not any(row.kept for row in rows if row.base_failed)
    is_correct = [
        row.kept == label_by_doc_id[row.doc_id] for row in rows if not row.base_failed
    ]
    assert np.mean(is_correct) > 0.99
