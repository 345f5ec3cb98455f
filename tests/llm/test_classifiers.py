"""Test the quality and toxicity classifiers on held-out documents and edge cases."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.llm import quality, queries, toxicity
from clickloom.llm.corpus import read_corpus_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_rows_preserved,
    make_docs_df,
    assign_doc_ids,
    make_prose,
    with_clashing_columns,
)


def make_low_quality_text(rng):
    """Generate uppercase text with excessive exclamation marks."""
    return make_prose(rng, 60).upper().replace(" ", "!! ")


def make_toxic_text(rng):
    """Generate prose containing synthetic toxic words."""
    return " ".join(
        f"{make_prose(rng, 20)} grobnak{rng.choice('aeiou')}" for _ in range(3)
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_on_both_classes(spark, data_root, query, label):
    data_dir = str(data_root / "sf0.1")
    predictions_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    )
    accuracy = dict(
        predictions_df.groupBy(label)
        .agg(F.avg((F.col("predicted") == F.col(label)).cast("int")))
        .collect()
    )
    assert accuracy[0] > 0.98 and accuracy[1] > 0.9


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path, query):
    data_dir = str(data_root / "sf0.001")
    scores = sorted(query(spark, data_dir).collect())
    is_held_out = (
        F.col("doc_id").isin([row.doc_id for row in scores if row.held_out]).cast("int")
    )
    flipped_labels = {
        name: F.abs(is_held_out - F.col(name)) for name in ("quality", "toxic")
    }
    read_corpus_table(spark, data_dir, "labels").withColumns(
        flipped_labels
    ).write.parquet(f"{tmp_path}/labels.parquet")
    no_metadata_df = read_corpus_table(spark, data_dir).drop("lang", "source")
    no_metadata_df.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(query(spark, str(tmp_path)).collect()) == scores


def assert_scores_edge_cases(
    spark, score_fn, model, score_column, negative_texts, positive_texts
):
    rows = [
        *assign_doc_ids([*negative_texts, *positive_texts, *EDGE_CASE_TEXTS]),
        (0, positive_texts[0]),
        (0, positive_texts[0]),
        (None, negative_texts[0]),
    ]
    results = score_fn(
        with_clashing_columns(make_docs_df(spark, rows), score_column), model
    ).collect()
    assert_rows_preserved(results, rows)
    scores = {row.text: row[score_column] for row in results}
    assert (
        all(0 <= row[score_column] == scores[row.text] <= 1 for row in results)
        and scores[None] == scores[""]
    )
    assert (
        max(map(scores.get, negative_texts))
        < 0.5
        < min(map(scores.get, positive_texts))
    )
    assert score_fn(make_docs_df(spark, []), model).collect() == []


def test_quality_model_trains_across_shards_with_edge_case_labels(spark):
    rng = random.Random(15)
    texts = [
        make_prose(rng, 60) if n % 2 else make_low_quality_text(rng) for n in range(200)
    ]
    docs_df = make_docs_df(spark, [*assign_doc_ids(texts), (200, None), (None, "x")])
    label_rows = [
        *((n, n % 2) for n in range(201)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id BIGINT, quality INT")
    model = quality.train_quality_model(
        with_clashing_columns(docs_df, "quality"), labels_df, 150, shard_bytes=20_000
    )
    high_quality_texts = [make_prose(rng, 30), make_prose(rng, 100_000)]
    assert_scores_edge_cases(
        spark,
        quality.score_quality,
        model,
        "quality_score",
        [make_low_quality_text(rng), make_low_quality_text(rng)],
        high_quality_texts,
    )


def test_detects_toxicity_in_unlabelled_documents(spark):
    rng = random.Random(16)
    texts = [
        make_toxic_text(rng) if n % 5 == 0 else make_prose(rng, 60) for n in range(600)
    ]
    docs_df = with_clashing_columns(
        make_docs_df(spark, [*assign_doc_ids(texts), (600, None), (None, "x")])
    )
    positives_df = spark.createDataFrame(
        [(n,) for n in [*range(0, 200, 5), 0, None, 999]], "doc_id BIGINT"
    )
    model = toxicity.train_toxicity_model(docs_df, positives_df, prior=0.2)
    clean_texts = [*texts[201::5], make_prose(rng, 100_000)]
    toxic_texts = [*texts[200::5], make_toxic_text(rng)]
    assert_scores_edge_cases(
        spark,
        toxicity.score_toxicity,
        model,
        "toxicity_score",
        clean_texts,
        toxic_texts,
    )


def test_training_with_empty_labels(spark):
    docs_df = make_docs_df(spark, [(1, "some text")])
    empty_labels_df = spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT")
    assert not np.any(quality.train_quality_model(docs_df, empty_labels_df).weights)
    assert toxicity.estimate_prior(empty_labels_df) == 0.5
    model = toxicity.train_toxicity_model(docs_df, empty_labels_df, prior=0.1)
    assert toxicity.score_toxicity(
        docs_df, model
    ).first().toxicity_score == pytest.approx(0.1)
