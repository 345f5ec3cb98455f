"""Test that each pipeline stage filters or transforms its target rows and preserves clean and edge-case rows."""

import random

import pytest

import corpus_pipeline
from clickloom.llm.corpus import DOCUMENT_COLUMNS, TABLE_SCHEMAS
from tests.llm.texts import make_prose, replace_random_words, with_clashing_columns

rng = random.Random(17)
ITEM = make_prose(rng, 30)
ORIGINAL = make_prose(rng, 200)
LONG = make_prose(rng, 50_000)
CLEAN_TEXTS = [make_prose(rng, 80) for _ in range(40)]
# Synthetic low-quality text and a fake password.
LOW_QUALITY_TEXTS = [text.upper().replace(" ", "!! ") for text in CLEAN_TEXTS[:20]]
TEXT_WITH_SECRET = f"{make_prose(rng, 40)} password=madeup99 {make_prose(rng, 40)}"
TEXTS = [
    *CLEAN_TEXTS,
    *LOW_QUALITY_TEXTS,
    ORIGINAL,
    ORIGINAL,
    replace_random_words(rng, ORIGINAL, 2),
    f"{make_prose(rng, 50)} {ITEM}",
    TEXT_WITH_SECRET,
    LONG,
]


def make_documents_df(spark, rows):
    full_rows = [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in rows
    ]
    return spark.createDataFrame(full_rows, TABLE_SCHEMAS["documents"])


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_documents_df(spark, enumerate(TEXTS)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id < len(CLEAN_TEXTS)), 0)
        for doc_id in range(len(CLEAN_TEXTS + LOW_QUALITY_TEXTS))
    ]
    spark.createDataFrame(labels, TABLE_SCHEMAS["labels"]).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame([(0, ITEM)], TABLE_SCHEMAS["benchmark"]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_all_stages(spark, data_dir):
    rows = sorted(corpus_pipeline.run(spark, data_dir).collect())
    assert [row.text for row in rows] == [
        *CLEAN_TEXTS,
        ORIGINAL,
        TEXT_WITH_SECRET.replace("password=madeup99", "[ASSIGN]"),
        LONG,
    ]
    assert all(
        row.round_trips
        and row.n_chars == len(row.text)
        and row.n_tokens == len(row.token_ids)
        for row in rows
    )


@pytest.mark.parametrize(("stage", "function"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, stage, function):
    rows = [
        (1, CLEAN_TEXTS[0]),
        (1, CLEAN_TEXTS[0]),
        (1, CLEAN_TEXTS[1]),
        (None, CLEAN_TEXTS[2]),
        (7, None),
        (8, ""),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows),
        "quality_score",
        "contaminated",
        "redacted_text",
        "token_ids",
    )
    result_df = function(spark, docs_df, data_dir)
    assert result_df.columns[:5] == DOCUMENT_COLUMNS and (
        stage == "bpe" or len(result_df.columns) == 5
    )

    actual = [
        (row.doc_id, row.text)
        for row in result_df.collect()
        if row.text or stage != "quality"
    ]
    expected = {"quality": rows[:4], "near_duplicates": rows[1:]}.get(stage, rows)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert function(spark, make_documents_df(spark, []), data_dir).collect() == []
