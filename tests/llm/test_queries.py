"""Test the built-in corpus queries against SQL or Python references, using sample and edge-case documents."""

import hashlib
import io
import pickle

import pytest
from pyspark import cloudpickle

from clickloom.llm import queries
from clickloom.llm.corpus import read_corpus_table
from tests.compare import assert_matches_sql
from tests.llm.texts import EDGE_CASE_TEXTS, make_docs_df

# Fake PII and credentials.
SENSITIVE_TEXT = "é a@b.c SSN 219-09-9999 1.2.3.4\nuser=bob token=" + "ab" * 12


@pytest.fixture(scope="module")
def data_dir(spark, data_root, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    sample_dir = str(data_root / "sf0.001")
    edge_case_df = make_docs_df(
        spark,
        [
            (-1, SENSITIVE_TEXT),
            *enumerate([*EDGE_CASE_TEXTS, " a\n\n b\tc  d \n"], start=1_000),
        ],
    )
    read_corpus_table(spark, sample_dir).select(edge_case_df.columns).union(
        edge_case_df
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    for name in ("benchmark", "labels"):
        read_corpus_table(spark, sample_dir, name).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query", ["repeated_bytes", "repeated_words", "near_duplicate_groups"]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    result_df = getattr(queries, query)(spark, data_dir)
    assert (
        assert_matches_sql(
            result_df, data_dir, getattr(queries, f"{query.upper()}_SQL")
        )
        > 200
    )


@pytest.mark.parametrize(
    ("query", "counts", "base", "spans"),
    [
        (
            queries.personal_data,
            (1, 1, 0, 0),
            "email:2:7,ip:24:31",
            "email:2:7,ssn:12:23,ip:24:31",
        ),
        (
            queries.secret_scan,
            (1, 0, 1),
            "assign:41:71,hex:47:71",
            "login:32:40,assign:41:71,hex:47:71",
        ),
    ],
)
def test_reports_pii_and_secret_spans(spark, data_dir, query, counts, base, spans):
    rows_by_id = {row[0]: row[1:] for row in query(spark, data_dir).collect()}
    assert rows_by_id[-1] == (*counts, hashlib.sha256(base.encode()).hexdigest(), spans)
    assert rows_by_id[1_000] == (*[0] * len(counts), hashlib.sha256().hexdigest(), "")


def test_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir):
    items, docs = (
        read_corpus_table(spark, data_dir, name).collect()
        for name in ("benchmark", "documents")
    )
    expected = {
        (doc.doc_id, str(item.item_id))
        for doc in docs
        for item in items
        if item.text in (doc.text or "")
    }
    contaminated_rows = (
        queries.find_benchmark_overlaps(spark, data_dir)
        .filter("contaminated")
        .collect()
    )
    assert (
        contaminated_rows
        and {
            (row.doc_id, item_id)
            for row in contaminated_rows
            for item_id in row.item_ids.split(",")
        }
        == expected
    )


class IsolatedTaskLoader(pickle.Unpickler):
    """Unpickler that simulates an executor without clickloom installed."""

    def find_class(self, module, name):
        assert not module.startswith(
            "clickloom"
        ), f"{module}.{name} does not travel with its task"
        return (
            int
            if module == "pyspark.core.broadcast"
            else super().find_class(module, name)
        )


def test_tasks_deserialize_without_package_installed(spark, data_dir, monkeypatch):
    serialized_tasks = []
    original_dumps = cloudpickle.dumps
    monkeypatch.setattr(
        cloudpickle,
        "dumps",
        lambda *args: serialized_tasks.append(original_dumps(*args))
        or serialized_tasks[-1],
    )
    for query in (
        queries.bpe_round_trip,
        queries.repeated_words,
        queries.quality_scores,
        queries.toxicity_scores,
    ):
        query(spark, data_dir)
    assert (
        len([IsolatedTaskLoader(io.BytesIO(task)).load() for task in serialized_tasks])
        > 5
    )
