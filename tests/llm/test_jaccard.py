"""Test the count-vector tree and near-duplicate grouping against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from clickloom.llm import jaccard
from clickloom.llm.jaccard import (
    drop_near_duplicates,
    group_near_duplicates,
    join_similar_documents,
)
from clickloom.llm.rtree import CountTree
from tests.llm import texts as sample
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    assign_doc_ids,
    make_prose,
    replace_random_words,
    split_words,
)


@pytest.mark.parametrize("size", [1, 8, 9, 200])
def test_count_tree_search_matches_brute_force(size):
    rng = np.random.default_rng(size)
    points = (
        rng.integers(1, 9, (5, 16))[rng.integers(0, 5, size)]
        + rng.integers(0, 3, (size, 16))
    ).astype(np.uint8)
    tree = CountTree(points)
    candidate_mask = rng.random(size) < 0.8
    for point in points:
        meets_threshold = 5 * np.minimum(points, point).sum(axis=1) >= 4 * np.maximum(
            points, point
        ).sum(axis=1)
        assert sorted(tree.search(point, Fraction(4, 5), candidate_mask)) == list(
            np.flatnonzero(meets_threshold & candidate_mask)
        )


def get_shingles(text, shingle_size):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def assert_matches_brute_force(spark, rows, shingle_size, threshold_pct, **kwargs):
    shingle_sets = {row: get_shingles(row[1], shingle_size) for row in rows}
    components = {row: {row} for row in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_pct * len(shingle_sets[a] | shingle_sets[b]):
            components |= dict.fromkeys(merged := components[a] | components[b], merged)

    docs_df = sample.with_clashing_columns(make_docs_df(spark, rows), "component_id")
    results = group_near_duplicates(
        docs_df, shingle_size, threshold_pct / 100, **kwargs
    ).collect()
    sample.assert_rows_preserved(results, rows)
    representatives = {(row.doc_id, row.text) for row in results if row.is_first}
    for row in results:
        component = components[row.doc_id, row.text]
        assert row.n_shingles == len(shingle_sets[row.doc_id, row.text])
        assert row.component_id == min(
            (doc_id for doc_id, _ in component if doc_id is not None), default=None
        )
        assert [doc_id for doc_id, _ in component & representatives] == [
            row.component_id
        ]


def test_grouping_handles_duplicates_transitive_matches_and_edge_cases(spark):
    rng = random.Random(5)
    chain = [make_prose(rng, 200)]
    for _ in range(8):
        chain.append(replace_random_words(rng, chain[-1], 3))
    rng.shuffle(chain)
    unique_words = [f"w{i}" for i in range(23)]
    long_text = make_prose(rng, 20_000)
    # Sharing 17 of 20 shingles is exactly at the threshold; 16 is below it.
    texts = [
        *chain,
        " ".join(unique_words),
        " ".join(unique_words[:20]),
        " ".join(unique_words[4:]),
        long_text,
        replace_random_words(rng, long_text, 99),
    ]
    texts += [
        "Two Words",
        "É",
        "é",
        "la la la",
        "la la la la",
        "la " * 50,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    duplicate_row = (90, make_prose(rng, 70))
    null_id_text = make_prose(rng, 70)
    edge_case_rows = [
        duplicate_row,
        duplicate_row,
        (1, make_prose(rng, 30)),
        (None, chain[0]),
        (None, null_id_text),
        (None, f"{null_id_text} too"),
    ]
    assert_matches_brute_force(spark, assign_doc_ids(texts) + edge_case_rows, 4, 85)


def test_skewed_group_near_threshold_across_many_tiles(spark):
    rng = random.Random(6)
    base_text = make_prose(rng, 150)
    boilerplate = make_prose(rng, 100)
    outliers = [replace_random_words(rng, base_text, 5) for _ in range(25)]
    texts = outliers + [
        replace_random_words(rng, base_text, rng.randint(1, 3)) for _ in range(50)
    ]
    texts += [f"{boilerplate} {make_prose(rng, rng.randint(9, 22))}" for _ in range(40)]
    assert_matches_brute_force(spark, assign_doc_ids(texts), 5, 80, tile_shingles=1500)


def test_search_cost_is_linear_when_variants_match_only_their_template(
    spark, monkeypatch
):
    def search_spy(cells_df, *args, original_search=jaccard._search):
        cell_counts.append(cells_df.count())
        return original_search(cells_df, *args)

    rng, cell_counts = random.Random(8), []
    included_template = make_prose(rng, 100)
    omitted_template = make_prose(rng, 100)
    texts = [
        f"{template} {make_prose(rng, 20)}"
        for template in (included_template, omitted_template)
        for _ in range(60)
    ]
    monkeypatch.setattr(jaccard, "_search", search_spy)
    assert_matches_brute_force(
        spark, assign_doc_ids([*texts, included_template]), 5, 80, tile_shingles=1500
    )
    assert sum(cell_counts) < 3 * 60


def test_join_returns_each_similar_pair_of_distinct_shingle_sets_once(spark):
    rng = random.Random(18)
    base_text = make_prose(rng, 150)
    long_text = make_prose(rng, 20_000)
    unique_words = [f"w{i}" for i in range(24)]
    texts = (
        [replace_random_words(rng, base_text, rng.randint(1, 4)) for _ in range(40)]
        + [base_text] * 3
        + [long_text, replace_random_words(rng, long_text, 9)]
    )
    # Sharing 16 of 20 shingles is exactly at the threshold.
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:20]),
        " ".join(unique_words[5:]),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *assign_doc_ids(texts),
        (0, texts[0]),
        (1, make_prose(rng, 30)),
        (None, base_text),
        (None, f"{base_text} too"),
    ]
    shingle_sets = {row: frozenset(get_shingles(row[1], 5)) for row in rows}
    representative_ids = {
        shingles: doc_id
        for (doc_id, _), shingles in reversed(shingle_sets.items())
        if shingles
    }

    def is_similar(a, b):
        return bool(a) and 5 * len(a & b) >= 4 * len(a | b)

    docs_df = sample.with_clashing_columns(
        make_docs_df(spark, rows), "n_links", "copies"
    )
    links, membership = (
        df.collect() for df in join_similar_documents(docs_df, tile_shingles=1500)
    )
    sorted_sets = sorted(
        representative_ids,
        key=lambda shingles: (
            representative_ids[shingles] is None,
            representative_ids[shingles],
        ),
    )
    expected = [
        (representative_ids[a], representative_ids[b], len(a & b) / len(a | b))
        for a, b in combinations(sorted_sets, 2)
        if is_similar(a, b)
    ]
    assert len(links) > 100 and sorted(map(tuple, links), key=repr) == sorted(
        expected, key=repr
    )
    sample.assert_rows_preserved(membership, rows)
    for row in membership:
        row_shingles = shingle_sets[row.doc_id, row.text]
        assert row.representative_id == representative_ids.get(row_shingles, row.doc_id)
        assert row.n_links == sum(
            is_similar(row_shingles, other) for other in shingle_sets.values()
        ) - bool(row_shingles)


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 4, 85)
    assert [df.collect() for df in join_similar_documents(make_docs_df(spark, []))] == [
        [],
        [],
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(7)
    base_text = make_prose(rng, 100)
    other_text = make_prose(rng, 100)
    rows = [
        (5, base_text),
        (3, replace_random_words(rng, base_text, 1)),
        (8, other_text),
        (8, other_text),
        (9, None),
        (10, None),
    ]
    docs_df = sample.with_clashing_columns(
        make_docs_df(spark, rows), "is_first", "others", "copy", "col1"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        (row.doc_id, row.is_first, row.col1) for row in deduplicated_df.collect()
    ) == [(doc_id, "mine", "mine") for doc_id in (3, 8, 9, 10)]
