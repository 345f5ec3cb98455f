"""Test that models beat their baselines on holdout data, are deterministic and do not leak future data."""

import itertools
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickloom import runtime
from clickloom.domain import (
    AD_CLICK,
    AD_IMPRESSION,
    ADD_TO_CART,
    EVENT_COUNTERS,
    PRODUCT_VIEW,
)
from clickloom.functions.times import utc_midnight
from clickloom.models import propensity, recommendations
from clickloom.models.forecast import forecast_impressions
from clickloom.models.recommendations import recommend_products
from clickloom.models.segments import segment_shoppers
from clickloom.plans.dates import FORECAST_START, HOLDOUT_START
from clickloom.plans.shared_sql import same_journey_sql
from clickloom.sources.tables import read_table, write_table
from tests.compare import assert_matches_sql, collect_sorted_rows, query_rows
from tests.rows import NOON, make_ad_event, ad_events, at
from tests.work import count_shuffled_rows


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.mark.parametrize(
    ("target", "least_area", "most_bias"),
    [(propensity.CLICK, 0.62, 0.03), (propensity.BASKET_TARGET, 0.61, 0.06)],
)
def test_propensity_meets_auc_and_bias_thresholds_on_holdout(
    spark, sample_dir, tmp_path, target, least_area, most_bias
):
    events_df = read_table(spark, sample_dir, "ad_events")
    scores_df = propensity.train_and_score(
        events_df, target, HOLDOUT_START, str(tmp_path)
    )
    labels_sql = f"""
        SELECT seq, EXISTS (FROM ad_events next WHERE next.event_type = '{target.outcome_type}'
                            AND {same_journey_sql("next", "e")} AND next.ts > e.ts
                            AND next.ts <= e.ts + to_seconds({target.window.seconds})) AS {target.label}
        FROM ad_events e WHERE event_type = '{target.event_type}' AND {same_journey_sql("e", "e")} AND ts >= '2025-05-18'"""
    assert_matches_sql(scores_df.drop("probability"), sample_dir, labels_sql)

    scores_pdf = scores_df.toPandas()
    is_positive = scores_pdf[target.label]
    probability = scores_pdf["probability"]
    auc = (probability.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()
    assert probability.between(0, 1).all()
    assert (
        auc >= least_area and abs(probability.mean() - is_positive.mean()) <= most_bias
    )
    expected_report = (len(scores_pdf), is_positive.mean(), probability.mean(), auc)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/quality")) == [
        pytest.approx(expected_report)
    ]
    assert spark.read.parquet(f"{tmp_path}/model/convergence").first().converged


def test_future_outcomes_do_not_leak_into_scores(spark, awkward_dir, tmp_path):
    events_df = read_table(spark, awkward_dir, "ad_events")
    split_ts = at(days=5, hours=11, seconds=20)
    no_future_clicks_df = events_df.where(
        (F.col("ts") < split_ts) | (F.col("event_type") != AD_CLICK)
    )
    scores, scores_without_future_clicks = (
        collect_sorted_rows(
            propensity.train_and_score(
                df, propensity.CLICK, split_ts, f"{tmp_path}/{run}", 10
            ).drop("clicked")
        )
        for run, df in enumerate([events_df, no_future_clicks_df])
    )
    assert (
        scores == scores_without_future_clicks
        and len({probability for _, probability in scores}) > 10
    )


def test_scores_default_to_half_without_training_data(spark, tmp_path):
    events_df = ad_events(spark, [make_ad_event(AD_CLICK, seq=1)])
    assert collect_sorted_rows(
        propensity.train_and_score(
            events_df, propensity.BASKET_TARGET, NOON, str(tmp_path), 4
        )
    ) == [(1, False, 0.5)]


def test_segments_are_compact_and_deterministic(spark, data_root, tmp_path):
    events_df = read_table(spark, str(data_root / "sf0.01"), "ad_events")
    shoppers_df = segment_shoppers(events_df, f"{tmp_path}/first")
    shoppers_pdf = shoppers_df.toPandas()
    features = np.log1p(shoppers_pdf[list(EVENT_COUNTERS)])
    segments = features.groupby(shoppers_pdf["segment"])

    within_sse, total_sse = (
        ((features - centroid) ** 2).sum().sum()
        for centroid in (segments.transform("mean"), features.mean())
    )
    assert within_sse <= 0.33 * total_sse
    saved_segments = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/first"))
    assert [(segment, size) for segment, _, size in saved_segments] == list(
        zip(range(4), segments.size())
    )
    assert np.allclose([centroid for _, centroid, _ in saved_segments], segments.mean())
    assert collect_sorted_rows(
        segment_shoppers(events_df.repartition(5), f"{tmp_path}/second")
    ) == collect_sorted_rows(shoppers_df)


@pytest.mark.parametrize("users", [[], ["only"], ["", "twin", None]])
def test_fewer_distinct_shoppers_than_segments(spark, tmp_path, users):
    shoppers_df = segment_shoppers(
        ad_events(spark, [make_ad_event(None, user_id=user) for user in users]),
        f"{tmp_path}/out",
    )
    assert collect_sorted_rows(shoppers_df) == [
        ("t", user, 0, 0, 0, 0, 0) for user in users if user is not None
    ]


def check_recommendations(spark, data_dir, output_dir):
    """Validate each shopper's recommendations and return hit counts for the model and the popularity baseline."""
    interactions = query_rows(
        data_dir,
        f"""SELECT DISTINCT tenant_id, user_id, product_id, ts >= '2025-05-18' FROM ad_events
            WHERE event_type IN ('{PRODUCT_VIEW}', '{ADD_TO_CART}')
              AND tenant_id || user_id || product_id || ts IS NOT NULL""",
    )
    train_products = defaultdict(set)
    holdout_products = defaultdict(set)
    popularity = defaultdict(Counter)
    for tenant, user, product, is_holdout in interactions:
        (holdout_products if is_holdout else train_products)[tenant, user].add(product)
        popularity[tenant].update([] if is_holdout else [product])
    ranked_products = {
        tenant: sorted(counts, key=lambda p: (-counts[p], p))
        for tenant, counts in popularity.items()
    }

    recs_by_shopper = defaultdict(list)
    events_df = read_table(spark, data_dir, "ad_events")
    for tenant, user, *rec in collect_sorted_rows(
        recommend_products(events_df, HOLDOUT_START, output_dir)
    ):
        recs_by_shopper[tenant, user].append(rec)
    assert recs_by_shopper.keys() <= train_products.keys()

    model_hits = baseline_hits = 0
    for shopper, seen_products in train_products.items():
        baseline = list(
            itertools.islice(
                (p for p in ranked_products[shopper[0]] if p not in seen_products), 5
            )
        )
        ranks, recommended, scores = (
            (list(column) for column in zip(*recs_by_shopper[shopper]))
            if baseline
            else ([], [], [])
        )
        assert ranks == list(range(1, len(baseline) + 1)) and len(
            recs_by_shopper[shopper]
        ) == len(set(recommended))
        assert all(
            p in popularity[shopper[0]] and p not in seen_products for p in recommended
        )
        assert scores == sorted(scores, reverse=True)
        model_hits += not holdout_products[shopper].isdisjoint(recommended)
        baseline_hits += not holdout_products[shopper].isdisjoint(baseline)
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/hits")) == [
        (model_hits, baseline_hits)
    ]
    return model_hits, baseline_hits


def test_recommendations_beat_popularity_baseline(spark, sample_dir, tmp_path):
    model_hits, baseline_hits = check_recommendations(spark, sample_dir, str(tmp_path))
    assert model_hits >= 1.25 * baseline_hits > 0


def test_returns_fewer_recommendations_only_when_catalogue_is_exhausted(
    spark, awkward_dir, tmp_path
):
    check_recommendations(spark, awkward_dir, str(tmp_path))


def test_recommendations_break_ties_by_product_id_and_consider_all_neighbours(
    spark, tmp_path
):
    products = [f"p{n:04}" for n in range(1_200)]
    views = [
        ("keen" if product < "p1000" else f"fan of {product}", product)
        for product in products
    ]
    views += [
        (f"mover {n}", product)
        for n in range(30)
        for product in ("hub", f"spoke{n:02}")
    ]
    views += [("regular", "hub"), *(("regular", f"spoke{n:02}") for n in range(25))]
    events = [
        make_ad_event(
            PRODUCT_VIEW,
            at(days=-1),
            tenant_id=str(product in products),
            user_id=user,
            product_id=product,
        )
        for user, product in views
    ]
    recs = collect_sorted_rows(
        recommend_products(ad_events(spark, events), NOON, str(tmp_path))
    )
    assert [product for _, user, _, product, _ in recs if user == "keen"] == products[
        1000:1005
    ]
    neighbour_scores = [
        (product, score) for _, user, _, product, score in recs if user == "regular"
    ]
    assert neighbour_scores == [
        (f"spoke{n}", pytest.approx(1 / 34)) for n in range(25, 30)
    ]


def test_recommendations_for_long_histories_are_exact_with_bounded_shuffle(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(6)
    shuffled_row_counts = []
    histories = {
        f"u{user:02}": [f"p{n:03}" for n in rng.permutation(200)[:60]]
        for user in range(80)
    }
    events = [
        make_ad_event(PRODUCT_VIEW, at(days=-1), user_id=user, product_id=p)
        for user in histories
        for p in histories[user]
    ]
    shopper_counts = Counter(itertools.chain(*histories.values()))
    transitions = [
        pair for history in histories.values() for pair in itertools.pairwise(history)
    ]
    pair_counts = Counter([*transitions, *(pair[::-1] for pair in transitions)])
    expected = []
    for user, seen_products in zip(histories, map(set, histories.values())):
        scores = defaultdict(float)
        for (product, neighbour), count in pair_counts.items():
            if product in seen_products and neighbour not in seen_products:
                scores[neighbour] = max(
                    scores[neighbour], count / (shopper_counts[product] + 3)
                )
        top_products = sorted((-score, product) for product, score in scores.items())[
            :5
        ]
        expected += [
            ("t", user, rank, product, -neg_score)
            for rank, (neg_score, product) in enumerate(top_products, 1)
        ]

    def record_shuffle_and_write(df, path):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return write_table(df, path)

    for module in (runtime, recommendations):
        monkeypatch.setattr(module, "write_table", record_shuffle_and_write)
    assert (
        collect_sorted_rows(
            recommend_products(ad_events(spark, events), NOON, str(tmp_path))
        )
        == expected
    )
    assert sum(shuffled_row_counts) < 40 * len(events)


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, tmp_path):
    sql = """SELECT tenant_id, campaign_id, ts::DATE, count(*) FROM ad_events
             WHERE event_type = 'AD_IMPRESSION' AND tenant_id || campaign_id || ts IS NOT NULL GROUP BY ALL"""
    counts = Counter({row[:3]: row[3] for row in query_rows(sample_dir, sql)})
    week = timedelta(days=7)
    active_campaigns = {
        key[:2] for key in counts if FORECAST_START - week <= key[2] < FORECAST_START
    }
    keys = sorted(
        (*campaign, day)
        for campaign in active_campaigns
        for day in pd.date_range(FORECAST_START, periods=7).date
    )

    rows = collect_sorted_rows(
        forecast_impressions(
            read_table(spark, sample_dir, "ad_events"), FORECAST_START, str(tmp_path)
        )
    )

    assert [row[:4] for row in rows] == [(*key, counts[key]) for key in keys]
    model_error = sum(abs(forecast - actual) for *_, actual, forecast in rows)
    baseline_error = sum(
        abs(counts[*key[:2], key[2] - week] - counts[key]) for key in keys
    )
    assert min(row[4] for row in rows) >= 0 and model_error < baseline_error
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/error")) == [
        (pytest.approx(model_error), baseline_error)
    ]


def test_constant_history_gives_flat_forecast_despite_future_spike(spark, tmp_path):
    history = [
        make_ad_event(AD_IMPRESSION, at(days=-days_ago), campaign_id="")
        for days_ago in range(1, 29)
        for _ in range(4)
    ]
    excluded_events = [
        make_ad_event(AD_IMPRESSION, at(days=-8), campaign_id="ended"),
        make_ad_event(AD_IMPRESSION, None),
    ]
    future_spike = [
        make_ad_event(AD_IMPRESSION, utc_midnight(NOON.date()), campaign_id="")
        for _ in range(99)
    ]
    forecasts_df = forecast_impressions(
        ad_events(spark, history + excluded_events + future_spike),
        NOON.date(),
        str(tmp_path),
    )
    assert [row[3:] for row in collect_sorted_rows(forecasts_df)] == [
        (actual, pytest.approx(4, abs=0.1)) for actual in [99] + [0] * 6
    ]
