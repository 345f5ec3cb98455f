"""Test that spaced-seed search finds every overlap found by brute-force comparison of all window pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from clickloom.llm.decontamination import find_contamination, build_spaced_seed_masks
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_rows_preserved,
    make_docs_df,
    assign_doc_ids,
    make_prose,
    replace_random_words,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    ("window", "substitutions"), [(13, 2), (13, 0), (8, 1), (20, 3)]
)
def test_seed_masks_tolerate_substitutions_at_any_position(window, substitutions):
    mask_positions = [
        {offset + i for offset, length in mask for i in range(length)}
        for mask in build_spaced_seed_masks(window, substitutions)
    ]
    shifted_masks = [
        {shift + i for i in positions}
        for positions in mask_positions
        for shift in range(window - max(positions))
    ]
    for substituted_positions in combinations(range(window), substitutions):
        assert any(
            positions.isdisjoint(substituted_positions) for positions in shifted_masks
        )


def overlaps_by_brute_force(text, benchmark_items):
    words = np.array(re.findall(r"[^\W_]+", (text or "").lower()), str)
    overlaps = []
    for item_id, item in benchmark_items:
        item = re.findall(r"[^\W_]+", item.lower())
        window_size, min_matches = (
            (13, 11) if len(item) >= 13 else (len(item), len(item))
        )
        if len(words) < window_size:
            continue
        starts_by_shift = {}
        for offset in range(len(item) - window_size + 1):
            match_counts = sum(
                words[i : len(words) - window_size + 1 + i] == item[offset + i]
                for i in range(window_size)
            )
            for start in np.flatnonzero(match_counts >= min_matches):
                starts_by_shift.setdefault(start - offset, []).append(start)
        overlaps += {
            (item_id, min(starts), max(starts) + window_size)
            for starts in starts_by_shift.values()
        }
    return sorted(overlaps)


def test_overlaps_match_brute_force(spark):
    rng = random.Random(8)
    items = assign_doc_ids(
        [
            make_prose(rng, 40),
            make_prose(rng, 13),
            make_prose(rng, 9),
            make_prose(rng, 70),
            "tick tock " * 9,
        ]
    )
    texts = [
        f"{make_prose(rng, 20)} {replace_random_words(rng, item, n)} {make_prose(rng, 9)}"
        for _, item in items[:4]
        for n in range(9)
    ]
    item_words = items[0][1].split()
    texts += [
        " ".join(item_words[:10]),
        " ".join(item_words[10:20]),
        " ".join(item_words[5:18]),
        ",\n“".join(item_words).replace("k", "K"),
    ]
    texts += [
        f"{items[1][1]} {make_prose(rng, 20_000)} {items[3][1]}",
        "tick tock " * 15,
        "too short to tell",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *assign_doc_ids(texts),
        (0, texts[0]),
        (0, make_prose(rng, 30)),
        (None, items[1][1]),
        (None, make_prose(rng, 30)),
    ]
    ignored_items = [
        (20, items[0][1]),
        (21, None),
        (22, ""),
        (None, "too short to tell"),
    ]

    docs_df = with_clashing_columns(make_docs_df(spark, rows), "overlaps")
    results = find_contamination(
        docs_df, make_docs_df(spark, items + ignored_items, "item_id")
    ).collect()
    assert_rows_preserved(results, rows)
    for row in results:
        assert [tuple(overlap) for overlap in row.overlaps] == overlaps_by_brute_force(
            row.text, items
        )
        assert row.contaminated == bool(row.overlaps)
    assert 20 < sum(row.contaminated for row in results) < len(results) - 20


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "word " * 20)]), ([(1, "word " * 20)], [])]
)
def test_empty_inputs(spark, rows, items):
    results = find_contamination(
        make_docs_df(spark, rows), make_docs_df(spark, items, "item_id")
    ).collect()
    assert [row.contaminated for row in results] == [False] * len(rows)
