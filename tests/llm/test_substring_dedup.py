"""Test matching statistics and word-level deduplication against brute-force implementations."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import arrays, automaton
from clickloom.llm.substring_dedup import remove_repeated_words
from tests.llm import texts as sample
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    assign_doc_ids,
    make_prose,
    replace_random_words,
    split_words,
)

passages = st.lists(
    st.tuples(st.integers(0, 4), st.text("abc", min_size=1, max_size=25)),
    min_size=1,
    max_size=5,
)


def flatten_documents(rows):
    words = np.array([ord(char) for _, text in rows for char in text], np.uint64)
    return (
        words,
        arrays.lengths_to_offsets([len(text) for _, text in rows]),
        np.array([doc_id for doc_id, _ in rows]),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(passages, passages)
def test_matching_statistics_count_only_earlier_documents(reference_docs, query_docs):
    def longest_match_length(doc_id, prefix):
        earlier_texts = [
            text for reference_id, text in reference_docs if reference_id < doc_id
        ]
        return max(
            (
                n
                for n in range(1, len(prefix) + 1)
                if any(prefix[-n:] in text for text in earlier_texts)
            ),
            default=0,
        )

    match_lengths = automaton.matching_statistics(
        automaton.build_automaton(*flatten_documents(sorted(reference_docs))),
        *flatten_documents(query_docs),
    )
    assert match_lengths.tolist() == [
        longest_match_length(doc_id, text[: i + 1])
        for doc_id, text in query_docs
        for i in range(len(text))
    ]


def assert_matches_brute_force(spark, rows, window_size, **dedup_options):
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    def nulls_last_key(doc_id):
        return math.inf if doc_id is None else doc_id

    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        rows, key=lambda row: nulls_last_key(row[0]), reverse=True
    ):
        first_doc_by_ngram |= dict.fromkeys(get_ngrams(text), nulls_last_key(doc_id))
    docs_df = sample.with_clashing_columns(make_docs_df(spark, rows), "n_words")
    result_rows = remove_repeated_words(docs_df, window_size, **dedup_options).collect()
    sample.assert_rows_preserved(result_rows, rows)
    for row in result_rows:
        words = split_words(row.text)
        removed_mask = np.zeros(len(words), bool)
        for i, ngram in enumerate(get_ngrams(row.text)):
            removed_mask[i : i + window_size] |= first_doc_by_ngram[
                ngram
            ] < nulls_last_key(row.doc_id)
        assert row.n_words == len(words)
        assert split_words(row.kept_text) == [
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        ]
        assert [tuple(span) for span in row.removed_spans] == list(
            zip(*arrays.find_runs(removed_mask))
        )
        assert removed_mask.any() or row.kept_text == (row.text or "")


def test_handles_duplicates_shared_passages_and_edge_cases(spark):
    rng = random.Random(3)
    base_text = make_prose(rng, 300)
    passage = make_prose(rng, 60)
    repeated_passage = make_prose(rng, 30)
    exact_window = make_prose(rng, 13)
    texts = [
        base_text,
        base_text,
        replace_random_words(rng, base_text, 9),
        base_text.upper(),
        base_text.replace(" ", "\n\t"),
        f"{repeated_passage} x {repeated_passage}",
    ]
    texts += [
        f"a {exact_window} b",
        f"c {exact_window} d",
        f"e {exact_window}s f",
        "la " * 40,
        "la " * 14,
        f"{passage}\n",
    ]
    texts += [
        f"{make_prose(rng, 30_000)} {passage} end",
        *EDGE_CASE_TEXTS,
        *(make_prose(rng, 50) for _ in range(10)),
    ]
    duplicate_row = (90, make_prose(rng, 70))
    rows = [
        *assign_doc_ids(texts),
        duplicate_row,
        duplicate_row,
        (1, make_prose(rng, 90)),
        (None, passage),
        (None, repeated_passage),
        (-4, repeated_passage),
    ]
    assert_matches_brute_force(spark, rows, 13)


def test_deduplicates_windows_missing_from_anchor_owner_without_broadcast(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(60)]
    assert_matches_brute_force(
        spark,
        assign_doc_ids(texts + texts[:1] * 30),
        7,
        shard_words=60,
        max_broadcast_bytes=0,
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    assert_matches_brute_force(spark, rows, 13)
