"""Test identity stitching, audience overlap and random walks against brute-force references."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickloom import runtime
from clickloom.domain import AD_IMPRESSION, ADD_TO_CART, PRODUCT_VIEW, SESSION_KEY
from clickloom.operators import walks
from clickloom.operators.identity import stitch_identities
from clickloom.operators.matrices import (
    compute_expected_visits,
    compute_visits_and_rewards,
)
from clickloom.operators.overlap import compute_audience_overlap
from clickloom.plans.audience import AUDIENCE_OVERLAP_SQL
from clickloom.plans.models import product_browse_rank
from clickloom.sources.tables import read_table, write_table
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.rows import make_ad_event, ad_events, make_df, write_tables
from tests.work import count_shuffled_rows


def sessions_by_tenant(events):
    grouped = defaultdict(lambda: defaultdict(list))
    valid_events = [
        event
        for event in events
        if all(event[name] is not None for name in (*SESSION_KEY, "ts"))
    ]
    for event in sorted(valid_events, key=lambda event: (event["ts"], event["seq"])):
        grouped[event["tenant_id"]][event["user_id"], event["session_id"]].append(event)
    return {tenant: list(sessions.values()) for tenant, sessions in grouped.items()}


def test_long_chain_and_shared_kiosk_each_form_one_identity_group(spark):
    chain = [f"c{i:02}" for i in random.Random(5).sample(range(40), 40)]
    visits = [
        (user, f"link{i}")
        for i, pair in enumerate(itertools.pairwise(chain))
        for user in pair
    ]
    visits += [(user, f"visit{i}") for i in range(50) for user in ("kiosk", f"a{i:02}")]
    visits += [("alone", ""), ("apart", ""), ("unknown", None), ("", "link0")]
    events = [
        make_ad_event(None, user_id=user, session_id=session)
        for user, session in visits
    ]
    events.append(
        make_ad_event(None, tenant_id="other", user_id="b", session_id="link0")
    )

    stitched_df = stitch_identities(ad_events(spark, events))
    groups = Counter(collect_sorted_rows(stitched_df.drop("user_id")))

    singletons = {
        ("t", "alone", 1): 1,
        ("t", "apart", 1): 1,
        ("t", "unknown", 1): 1,
        ("other", "b", 1): 1,
    }
    assert groups == {("t", "c00", 40): 40, ("t", "a00", 51): 51, **singletons}


@pytest.mark.parametrize("crawlers", [2, 6, 30])
def test_overlap_is_exact_with_crawlers_and_small_tiles(spark, tmp_path, crawlers):
    rng = random.Random(2)
    campaigns = ["", "é", *map(str, range(25))]
    campaigns_by_user = {
        f"crawler{i}": rng.sample(campaigns, 25 - i % 20) for i in range(crawlers)
    }
    campaigns_by_user |= {
        f"user{i}": rng.choices(campaigns, k=rng.randint(1, 9)) for i in range(60)
    }
    events = [
        make_ad_event(AD_IMPRESSION, user_id=user, campaign_id=campaign)
        for user in campaigns_by_user
        for campaign in campaigns_by_user[user]
    ]
    data_dir = write_tables(tmp_path, ad_events=events)
    overlap_df = compute_audience_overlap(
        read_table(spark, data_dir, "ad_events"), tile_size=2
    )
    assert assert_matches_sql(overlap_df, data_dir, AUDIENCE_OVERLAP_SQL) > 20


def write_wide_viewer_events(output_dir):
    rng = random.Random(3)
    impressions = [
        (str(user), str(campaign))
        for user in range(20)
        for campaign in rng.sample(range(200), 60)
    ]
    events = [
        make_ad_event(AD_IMPRESSION, user_id=user, campaign_id=campaign)
        for user, campaign in impressions
    ]
    return write_tables(output_dir, ad_events=events), len(events)


def test_pairs_below_threshold_are_not_shuffled(spark, tmp_path):
    data_dir, impression_count = write_wide_viewer_events(tmp_path)
    overlap_df = compute_audience_overlap(read_table(spark, data_dir, "ad_events"))
    pair_count = assert_matches_sql(overlap_df, data_dir, AUDIENCE_OVERLAP_SQL)
    assert (
        0
        < pair_count
        < count_shuffled_rows(overlap_df)
        < 3 * (impression_count + pair_count)
    )


def test_overlap_is_exact_when_tiles_are_split_by_user(spark, tmp_path):
    data_dir, _ = write_wide_viewer_events(tmp_path)
    overlap_df = compute_audience_overlap(
        read_table(spark, data_dir, "ad_events"), tile_size=8, tile_viewers=45
    )
    assert assert_matches_sql(overlap_df, data_dir, AUDIENCE_OVERLAP_SQL) > 20


def test_browse_rank_matches_reference_pagerank(spark, awkward_dir, awkward_rows):
    expected = []
    views = [
        e
        for e in awkward_rows["ad_events"]
        if e["event_type"] == PRODUCT_VIEW and e["product_id"] is not None
    ]
    for tenant, sessions in sessions_by_tenant(views).items():
        view_sequences = [
            [event["product_id"] for event in session] for session in sessions
        ]
        view_counts = Counter(itertools.chain(*view_sequences))
        products = list(view_counts)
        adjacency = np.zeros((len(products), len(products)))
        for source, target in itertools.chain(*map(itertools.pairwise, view_sequences)):
            adjacency[products.index(source), products.index(target)] += (
                source != target
            )
        adjacency[adjacency.sum(axis=1) == 0] = 1
        transition_matrix = 0.85 * adjacency / adjacency.sum(
            axis=1, keepdims=True
        ) + 0.15 / len(products)
        scores = np.linalg.matrix_power(transition_matrix, 512)[0]
        expected += [
            (tenant, product, view_counts[product], float(score))
            for product, score in zip(products, scores)
        ]
    assert_same_rows(
        collect_sorted_rows(product_browse_rank(spark, awkward_dir)), expected
    )


def test_slowly_mixing_walk_converges_in_few_passes(spark, monkeypatch):
    size, written_paths = 60, []
    weights = np.eye(size, k=1) + np.eye(size, k=-1)
    weights *= 0.85 / weights.sum(axis=1, keepdims=True)
    edges = [
        ("t", str(source), str(target), weights[source, target])
        for source, target in np.argwhere(weights)
    ]
    nodes_df = make_df(
        spark,
        "tenant_id STRING, node STRING",
        [("t", str(node)) for node in range(size)],
    )
    edges_df = make_df(
        spark, "tenant_id STRING, source STRING, node STRING, weight DOUBLE", edges
    )
    monkeypatch.setattr(
        runtime,
        "write_table",
        lambda df, path: written_paths.append(path) or write_table(df, path),
    )

    visits = {
        int(node): count
        for _, node, count in collect_sorted_rows(
            compute_expected_visits(nodes_df, edges_df)
        )
    }

    assert visits == pytest.approx(
        dict(enumerate(np.linalg.inv(np.identity(size) - weights).sum(axis=0))),
        rel=1e-9,
    )
    assert len(written_paths) <= 9
    assert set(
        collect_sorted_rows(
            compute_expected_visits(nodes_df, edges_df.limit(0)).select("visits")
        )
    ) == {(1.0,)}
    assert compute_expected_visits(nodes_df.limit(0), edges_df.limit(0)).isEmpty()


@pytest.mark.parametrize("block_pages", [512, 2])
def test_removal_effects_match_converged_markov_chain(
    spark, awkward_dir, awkward_rows, block_pages
):
    start, converted, abandoned = range(3)
    expected = []
    for tenant, sessions in sessions_by_tenant(awkward_rows["ad_events"]).items():
        transitions = defaultdict(Counter)
        for session in sessions:
            cart_times = [
                event["ts"] for event in session if event["event_type"] == ADD_TO_CART
            ]
            impressions = [
                e
                for e in session
                if e["event_type"] == AD_IMPRESSION
                and not (cart_times and e["ts"] >= cart_times[0])
            ]
            pages = [
                page
                for e in impressions
                if (page := (e["context"] or {}).get("page")) is not None
            ]
            for source, target in itertools.pairwise(
                [start, *pages, converted if cart_times else abandoned] if pages else []
            ):
                transitions[source][target] += 1

        def compute_conversion_prob(removed_page, transitions=transitions):
            probs = defaultdict(float, {converted: 1.0})
            for _, state in itertools.product(
                range(1_000), transitions.keys() - {removed_page}
            ):
                probs[state] = (
                    sum(
                        probs[target] * count
                        for target, count in transitions[state].items()
                    )
                    / transitions[state].total()
                )
            return probs[start]

        expected += [
            (
                tenant,
                page,
                transitions[page].total(),
                compute_conversion_prob(None),
                compute_conversion_prob(page),
            )
            for page in transitions.keys() - {start}
        ]
    effects_df = walks.compute_page_removal_effects(
        read_table(spark, awkward_dir, "ad_events"), block_pages
    )
    assert_same_rows(collect_sorted_rows(effects_df), expected)


@pytest.mark.parametrize(
    ("size", "weight", "block_nodes"), [(40, 0.01, 10), (1_600, 0.2, 512)]
)
def test_distributed_walk_solvers_match_dense_inverse(spark, size, weight, block_nodes):
    rng = np.random.default_rng(4)
    rewards = rng.random(size)
    matrix = np.identity(size)
    node_ids = list(map(str, range(size)))
    edges = [
        (source, int(target))
        for source in range(size)
        for target in rng.choice(size, 4)
    ]
    for edge in edges:
        matrix[edge] -= weight
    nodes = [("small", "x", 1.0), *(("big", *node) for node in zip(node_ids, rewards))]
    edge_rows = [
        ("small", "x", "x", 0.5),
        *(("big", str(source), str(target), weight) for source, target in edges),
    ]
    nodes = make_df(spark, "tenant_id STRING, node STRING, reward DOUBLE", nodes)
    edges_df = make_df(
        spark, "tenant_id STRING, source STRING, node STRING, weight DOUBLE", edge_rows
    )

    inverse = np.linalg.inv(matrix)
    expected_visits = [("big", *row) for row in zip(node_ids, inverse.sum(axis=0))]
    assert_same_rows(
        collect_sorted_rows(compute_expected_visits(nodes, edges_df)),
        [("small", "x", 2.0), *expected_visits],
    )
    expected_solution = [
        ("big", *row) for row in zip(node_ids, inverse.diagonal(), inverse @ rewards)
    ]
    assert_same_rows(
        collect_sorted_rows(compute_visits_and_rewards(nodes, edges_df, block_nodes)),
        [("small", "x", 2.0, 2.0), *expected_solution],
    )
