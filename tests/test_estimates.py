"""Test that approximate aggregations stay within their documented error bounds."""

import bisect
from collections import Counter

import pytest

from clickloom import schemas
from clickloom.operators import insights as insight_operators
from clickloom.operators import log_health
from clickloom.plans import attribution, ingestion, insights, streams
from clickloom.plans.shared_sql import same_journey_sql
from tests.compare import collect_sorted_rows, query_rows
from tests.rows import NOON, make_df


def assert_quantiles(sorted_values, estimates, probabilities):
    assert list(estimates) == sorted(estimates)
    rank_tolerance = 0.005 * len(sorted_values) + 1
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect.bisect_left(sorted_values, estimate) + 1
        max_rank = bisect.bisect_right(sorted_values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - rank_tolerance
            <= probability * len(sorted_values)
            <= max_rank + rank_tolerance
        )


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


def test_arrival_lag_quantiles(spark, data_dir):
    exact_rows = query_rows(
        data_dir,
        """SELECT tenant_id, date_trunc('week', arrival_ts)::DATE,
                  list_sort(list(epoch_us(arrival_ts) // 1000 - epoch_us(ts) // 1000))
           FROM ad_events WHERE tenant_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL""",
    )
    for row, (*key, lags) in zip(
        collect_sorted_rows(ingestion.approx_arrival_lag_quantiles(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert row[:4] == (*key, len(lags), sum(lag > 10_000 for lag in lags))
        assert_quantiles(lags, row[4:], [0.5, 0.95, 0.99])


def test_basket_delay_quantiles(spark, data_dir):
    exact_rows = query_rows(
        data_dir,
        f"""SELECT tenant_id, campaign_id, list(delay ORDER BY delay) FROM (
                SELECT click.seq, click.tenant_id, click.campaign_id,
                       min(epoch_us(cart.ts) - epoch_us(click.ts)) // 1000 AS delay
                FROM ad_events click JOIN ad_events cart ON {same_journey_sql("click", "cart")} AND cart.ts > click.ts
                WHERE click.event_type = 'AD_CLICK' AND cart.event_type = 'ADD_TO_CART' GROUP BY ALL)
            GROUP BY ALL""",
    )
    approx_rows = collect_sorted_rows(
        attribution.approx_basket_delay_quantiles(spark, data_dir)
    )
    for row, (*key, delays) in zip(approx_rows, exact_rows, strict=True):
        assert row[:3] == (*key, len(delays))
        assert_quantiles(delays, row[3:], [0.5, 0.9, 0.99])


def test_distinct_customer_estimates(spark, data_dir):
    exact_counts = {
        request_id: answer
        for request_id, _, answer in query_rows(
            data_dir, insights.ARCHIVE_CUSTOMER_ANSWERS_SQL
        )
    }
    estimates = dict(
        collect_sorted_rows(insights.approx_request_customers(spark, data_dir))
    )
    assert estimates.keys() == exact_counts.keys()
    assert all(
        is_within_tolerance(estimates[request_id], exact_counts[request_id])
        for request_id in exact_counts
    )


def test_high_cardinality_sketches_stay_small_and_deduplicate_across_days(spark):
    facts_df = spark.range(200_000).selectExpr(
        "'t' AS tenant_id",
        "'c' AS campaign_id",
        "'clicks' AS metric_type",
        "string(id % 100000) AS user_id",
        f"date_add(DATE '{NOON.date()}', int(id % 3)) AS metric_date",
    )
    sketches_df = insight_operators.build_daily_customer_sketches(facts_df)
    assert all(
        len(sketch) < 20_000
        for (sketch,) in collect_sorted_rows(sketches_df.select("sketch"))
    )
    requests_df = make_df(
        spark, schemas.INSIGHT_REQUEST, [(1, "t", "c", "clicks", None, None)]
    )
    assert is_within_tolerance(
        insight_operators.estimate_customers(requests_df, sketches_df)
        .first()
        .customers,
        100_000,
    )


def test_lifetime_reach(spark, awkward_dir):
    exact_rows = query_rows(
        awkward_dir,
        """SELECT tenant_id, campaign_id, count(*), count(DISTINCT user_id) FROM ad_events
           WHERE event_type = 'AD_IMPRESSION' AND tenant_id || campaign_id || user_id IS NOT NULL GROUP BY ALL""",
    )
    for row, exact_row in zip(
        collect_sorted_rows(streams.stream_approx_reach(spark, awkward_dir)),
        exact_rows,
        strict=True,
    ):
        assert (
            row[:3] == exact_row[:3]
            and is_within_tolerance(row[3], exact_row[3])
            and 1 <= row[3] <= row[2]
        )


def assert_hot_keys(hot_key_rows, records):
    key_counts = Counter(records)
    stream_totals = Counter(stream for stream, _ in records)
    assert {row[:2] for row in hot_key_rows} >= {
        key
        for key, count in key_counts.items()
        if count >= 0.01 * stream_totals[key[0]]
    }
    for stream, key, total, estimate in hot_key_rows:
        assert total == stream_totals[stream]
        assert (
            abs(estimate - key_counts[stream, key])
            <= 0.005 * total
            <= key_counts[stream, key]
        )


def test_hot_keys(spark, data_dir):
    records = query_rows(data_dir, "SELECT stream_name, partition_key FROM shopper_log")
    assert_hot_keys(
        collect_sorted_rows(ingestion.approx_hot_partition_keys(spark, data_dir)),
        records,
    )


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 100 < 60 THEN string(id % 100) ELSE concat('k', id) END"
    log_df = spark.range(100_000).selectExpr(
        "'s' AS stream_name", f"{key_expr} AS partition_key"
    )
    assert_hot_keys(
        collect_sorted_rows(log_health.find_hot_partition_keys(log_df)),
        collect_sorted_rows(log_df),
    )
