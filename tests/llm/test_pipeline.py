from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cardscope.operators.bounded import create_local_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    unpack_token_ids,
    with_conflicting_columns,
)

LEAKED_TEXT = make_prose("leak", 20)


@pytest.fixture
def data_dir(spark, tmp_path):
    create_local_table(
        spark, [(1, LEAKED_TEXT)], "item_id bigint, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, data_dir, ids_of
):
    clean_texts = {doc_id: make_prose(doc_id, 200) for doc_id in range(20)}
    # The password is a dummy test value.
    dirty_texts = {
        20: "too short",
        21: clean_texts[3].replace("\n", " "),
        22: make_prose(22) + LEAKED_TEXT,
    }
    dirty_texts[23] = f"{make_prose(23)} password=9f3a7c1e5b2d8046af"
    documents(spark, (clean_texts | dirty_texts).items()).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    tokens_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        tokens_by_doc[piece.doc_id] += unpack_token_ids(piece.token_ids)
    assert tokens_by_doc == {
        doc_id: ids_of(text)
        for doc_id, text in (
            clean_texts | {23: f"{make_prose(23)} password=[REDACTED]"}
        ).items()
    }


def test_pack_stage_preserves_all_tokens_of_edge_case_rows(spark, data_dir, ids_of):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, make_prose(1)),
        (20, make_prose(1)),
        (None, make_prose(2)),
    ]
    pieces = corpus_pipeline.pack(
        spark, with_conflicting_columns(documents(spark, rows)), data_dir
    ).collect()
    token_counts = Counter(
        (piece.doc_id, token)
        for piece in pieces
        for token in unpack_token_ids(piece.token_ids)
    )
    assert token_counts == Counter(
        (doc_id, token) for doc_id, text in rows for token in ids_of(text)
    )


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.apply_quality_rules, [8, 20, 20, None]),
        (corpus_pipeline.remove_near_duplicates, [0, *range(3, 9), 20, None]),
        (corpus_pipeline.decontaminate, [*range(9), 20, 20, None]),
        (corpus_pipeline.redact, [*range(9), 20, 20, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, data_dir, stage, kept
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, make_prose(1)),
        (20, make_prose(1)),
        (None, make_prose(2)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert [
        row.doc_id
        for row in result_df.orderBy(result_df.doc_id.asc_nulls_last()).collect()
    ] == kept


def test_empty_input_returns_no_rows(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
