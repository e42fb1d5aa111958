import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dockroutes.llm import bpe, queries
from dockroutes.schemas import LONG, TEXT, build_schema
from dockroutes.sources.tables import get_table_path
from dockroutes.storage.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_random_text,
)
from tests.support import create_arrow_table, assert_same_rows, data_dir

BENCHMARK_SCHEMA = build_schema(item_id=LONG, text=TEXT)


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    rng = random.Random(1)
    base_text, shared_passage, benchmark_text, unique_text = (
        generate_random_text(rng, n) for n in (300, 60, 30, 100)
    )
    clean_rows = [(100 + n, generate_random_text(rng, 80)) for n in range(30)] + [
        (None, generate_random_text(rng, 50))
    ]
    rows = [
        *clean_rows,
        *enumerate(EDGE_CASE_TEXTS, start=50),
        (1, base_text + " ###" * 20),
        (2, base_text),
        (2, base_text),
        (3, apply_random_edits(rng, base_text, 2)),
        (4, f"{shared_passage}.{generate_random_text(rng, 100)}"),
        (5, f"{unique_text}:{shared_passage}"),
        (6, shared_passage),
        (7, f"{generate_random_text(rng, 50)} {benchmark_text}"),
    ]
    pq.write_table(
        create_arrow_table(BENCHMARK_SCHEMA, [(1, benchmark_text)]),
        get_table_path(tmp_path, "benchmark"),
    )
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    expected_dtypes = docs_df.dtypes
    ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert (
            docs_df.dtypes == expected_dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        ids_per_stage.append(
            sorted(row.doc_id for row in docs_df.filter("doc_id < 100").collect())
        )
    assert ids_per_stage == [
        [2, 2, 3, 4, 5, 6, 7],
        [2, 4, 5, 6, 7],
        [2, 4, 5, 7],
        [2, 4, 5],
    ]

    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, rows),
        get_table_path(tmp_path, "documents"),
    )
    expected = [*clean_rows, (2, base_text), rows[-4], (5, f"{unique_text}:")]
    assert_same_rows(bpe.decode(corpus_pipeline.run(spark, str(tmp_path))), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.license_scan,
        queries.jaccard_components,
        queries.repeat_removal,
        queries.bpe_round_trip,
        queries.page_main_text,
        queries.balanced_shards,
        queries.section_token_counts,
        queries.reply_ordered_chats,
        queries.quality_verdicts,
        queries.benchmark_leaks,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    for table in ("documents", "pages", "conversations", "benchmark"):
        schema = pq.read_schema(get_table_path(data_dir("sf0.001"), table))
        pq.write_table(schema.empty_table(), get_table_path(tmp_path, table))
    assert query(spark, str(tmp_path)).collect() == []
