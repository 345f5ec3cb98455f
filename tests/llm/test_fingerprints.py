"""Test that fingerprints estimate the Jaccard similarity of Lempel-Ziv dictionaries."""

import random

from pyspark.sql import functions as F

from clickloom.llm.fingerprints import (
    NUM_BINS,
    add_fingerprints,
    fingerprint_to_hex,
    fingerprint_similarity,
    lz78_phrases,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_rows_preserved,
    make_docs_df,
    assign_doc_ids,
    make_prose,
    with_clashing_columns,
)


def test_lz78_phrases_are_shortest_unseen_prefixes():
    assert lz78_phrases("aababcabcé語a") == {"a", "ab", "abc", "abcé", "語"}


def test_fingerprint_similarity_approximates_phrase_jaccard(spark):
    rng = random.Random(13)
    base_text = make_prose(rng, 3_000)
    texts = [
        base_text[:prefix_len] + make_prose(rng, 3_000)[: len(base_text) - prefix_len]
        for prefix_len in range(0, len(base_text), 2_000)
    ] + [base_text, "", "qq"]
    (base_row,) = add_fingerprints(
        make_docs_df(spark, [(0, base_text)]), bins=1024
    ).collect()
    variants_df = add_fingerprints(
        make_docs_df(spark, assign_doc_ids(texts)), bins=1024
    )
    for text, estimate in variants_df.select(
        "text", fingerprint_similarity("fingerprint", F.lit(base_row.fingerprint))
    ).collect():
        exact = len(lz78_phrases(base_text) & lz78_phrases(text)) / len(
            lz78_phrases(base_text) | lz78_phrases(text)
        )
        assert abs(estimate - exact) < 0.06 and (0 < exact < 1 or estimate == exact)


def test_fingerprint_depends_only_on_full_text(spark):
    rng = random.Random(14)
    long_text = make_prose(rng, 100_000)
    rows = [
        *assign_doc_ids(
            [long_text, f"{long_text} {make_prose(rng, 20_000)}", *EDGE_CASE_TEXTS]
        ),
        (0, "x"),
        (0, "x"),
        (None, long_text),
    ]
    docs_df = add_fingerprints(
        with_clashing_columns(make_docs_df(spark, rows), "fingerprint")
    )
    derived_columns = {
        "shown": fingerprint_to_hex("fingerprint"),
        "self": fingerprint_similarity("fingerprint", "fingerprint"),
    }
    results = docs_df.withColumns(derived_columns).collect()
    assert_rows_preserved(results, rows)
    pairs = {(row.text or "", row.shown) for row in results}
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({fingerprint_hex for _, fingerprint_hex in pairs})
    )
    assert dict(pairs)[""] == "0000" * NUM_BINS and {row.self for row in results} == {
        1.0
    }


def test_empty_input(spark):
    assert add_fingerprints(make_docs_df(spark, [])).collect() == []
