"""Test BWT merging against sorted suffixes, and byte-level deduplication against brute-force window counts."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import arrays, bwt
from clickloom.llm.anchors import split_into_segments
from clickloom.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_rows_preserved,
    make_docs_df,
    assign_doc_ids,
    make_prose,
    replace_random_words,
    with_clashing_columns,
)

byte_strings = st.text("ab\x00", max_size=40).map(str.encode)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(byte_strings, min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(1, 50),
)
def test_bwt_merge_returns_suffix_order_and_lcp_array(shards, depth):
    transforms, suffixes = [], []
    for shard in shards:
        symbols, suffix_array = bwt.transform(
            *arrays.flatten_bytes(pa.array(shard, pa.binary()))
        )
        shard_suffixes = [
            string[i:] for string in shard for i in range(len(string) + 1)
        ]
        assert [shard_suffixes[i] for i in suffix_array] == sorted(shard_suffixes)
        transforms.append(symbols)
        suffixes += [shard_suffixes[i][:depth] for i in suffix_array]

    interleave, lcp = bwt.merge(transforms, depth)
    merged = [suffixes[row] for row in interleave]
    assert merged == sorted(suffixes)
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


@settings(deadline=None, database=None)
@given(st.lists(byte_strings, max_size=4), st.integers(1, 6), st.integers(0, 6))
def test_identical_windows_share_an_anchor(texts, anchor_length, extra_length):
    window_size = anchor_length + extra_length
    data, offsets = arrays.flatten_bytes(pa.array(texts, pa.binary()))
    segments = split_into_segments(
        data.astype(np.uint64), offsets, window_size, anchor_length
    )
    anchor_by_window, covered_positions = {}, []
    for row, start, window_count, anchor, may_repeat in zip(
        segments.row, segments.start, segments.windows, segments.anchor, segments.recurs
    ):
        windows = [
            texts[row][i : i + window_size] for i in range(start, start + window_count)
        ]
        assert window_count <= extra_length + 1 and (
            may_repeat or len(set(windows)) == window_count
        )
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        covered_positions += [(row, i) for i in range(start, start + window_count)]
    assert covered_positions == [
        (row, i)
        for row, text in enumerate(texts)
        for i in range(len(text) - window_size + 1)
    ]


def assert_matches_brute_force(spark, rows, window_size, **dedup_options):
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[i : i + window_size]
        for data in encoded_texts
        for i in range(len(data) - window_size + 1)
    )
    result_rows = remove_repeated_bytes(
        with_clashing_columns(make_docs_df(spark, rows), "kept_bytes"),
        window_size,
        **dedup_options,
    ).collect()
    assert_rows_preserved(result_rows, rows)
    for row in result_rows:
        data = (row.text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - window_size + 1):
            if window_counts[data[i : i + window_size]] > 1:
                removed_mask[i : i + window_size] = True
        assert row.kept_bytes == np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        assert [tuple(span) for span in row.removed_spans] == list(
            zip(*arrays.find_runs(removed_mask))
        )


def test_handles_duplicates_shared_passages_periodic_text_and_edge_cases(spark):
    rng = random.Random(1)
    base_text = make_prose(rng, 400)
    passage = make_prose(rng, 60)
    repeated_passage = make_prose(rng, 50)
    exact_window = "".join(rng.choices("xyz", k=200))
    texts = [
        base_text,
        base_text,
        replace_random_words(rng, base_text, 5),
        f"{repeated_passage} {make_prose(rng, 9)} {repeated_passage}",
        "a" * 201,
        "b" * 200,
        "cde" * 900,
    ]
    texts += [
        f"1{exact_window}2",
        f"3{exact_window}4",
        f"5{exact_window[:-1]}6",
        exact_window[:120],
        exact_window[120:],
        f"é{passage}é",
        f"©{passage}è",
    ]
    texts += [
        f"{make_prose(rng, 40_000)} {passage}",
        *EDGE_CASE_TEXTS,
        *(make_prose(rng, 80) for _ in range(10)),
    ]
    duplicate_row = (90, make_prose(rng, 70))
    rows = [
        *assign_doc_ids(texts),
        duplicate_row,
        duplicate_row,
        (0, make_prose(rng, 90)),
        (None, passage),
        (None, make_prose(rng, 70)),
    ]
    assert_matches_brute_force(spark, rows, 200)


def test_splits_skewed_anchor_groups_without_missing_duplicates(spark):
    rng = random.Random(2)
    passage = make_prose(rng, 12)
    texts = [
        f"{make_prose(rng, 12)} {passage} {make_prose(rng, 12)}" for _ in range(80)
    ]
    assert_matches_brute_force(
        spark, assign_doc_ids([*texts, texts[0], "ab" * 100]), 60, group_bytes=1500
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    assert_matches_brute_force(spark, rows, 200)
