"""Audience queries: reach, overlap, retention, click burst detection and identity stitching."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import audience
from clickloom.operators.identity import stitch_identities
from clickloom.operators.overlap import compute_audience_overlap
from clickloom.sources.tables import read_table

_VIEWS = """
    views AS (
        FROM ad_events WHERE event_type = 'AD_IMPRESSION'
                         AND tenant_id IS NOT NULL AND campaign_id IS NOT NULL AND user_id IS NOT NULL)"""


def reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users reached and users who clicked, by campaign and impression frequency."""
    return audience.compute_frequency_distribution(
        read_table(spark, data_dir, "ad_events")
    )


REACH_FREQUENCY_SQL = f"""
WITH {_VIEWS},
viewers AS (SELECT tenant_id, campaign_id, user_id, count(*) AS impressions FROM views GROUP BY ALL),
clickers AS (SELECT DISTINCT tenant_id, campaign_id, user_id, 1 AS clicked FROM ad_events WHERE event_type = 'AD_CLICK')
SELECT tenant_id, campaign_id, least(impressions, 10) AS frequency, count(*) AS user_count,
       sum(impressions)::BIGINT AS impression_count, count(clicked) AS click_users
FROM viewers LEFT JOIN clickers USING (tenant_id, campaign_id, user_id) GROUP BY ALL
"""


def rolling_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each campaign's distinct viewers per day, over the trailing 7 and 30 days, and to date."""
    return audience.compute_rolling_reach(read_table(spark, data_dir, "ad_events"))


ROLLING_CAMPAIGN_REACH_SQL = f"""
WITH {_VIEWS},
seen AS (SELECT DISTINCT tenant_id, campaign_id, user_id, ts::DATE AS day FROM views WHERE ts IS NOT NULL),
days AS (SELECT DISTINCT tenant_id, campaign_id, day AS metric_date FROM seen)
SELECT tenant_id, campaign_id, metric_date,
       count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (day < metric_date) AS new_users,
       count(DISTINCT user_id) FILTER (day = metric_date) AS reach_1d,
       count(DISTINCT user_id) FILTER (day > metric_date - 7) AS reach_7d,
       count(DISTINCT user_id) FILTER (day > metric_date - 30) AS reach_30d,
       count(DISTINCT user_id) AS reach_to_date
FROM days JOIN seen USING (tenant_id, campaign_id) WHERE day <= metric_date GROUP BY 1, 2, 3
"""


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's campaign pairs whose audiences share at least five users."""
    return compute_audience_overlap(read_table(spark, data_dir, "ad_events"))


AUDIENCE_OVERLAP_SQL = f"""
WITH {_VIEWS},
viewers AS (
    SELECT *, count(*) OVER (PARTITION BY tenant_id, campaign_id) AS users
    FROM (SELECT DISTINCT tenant_id, campaign_id, user_id FROM views))
SELECT tenant_id, a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, a.users AS users_a, b.users AS users_b,
       count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS jaccard
FROM viewers a JOIN viewers b USING (tenant_id, user_id)
WHERE a.campaign_id < b.campaign_id GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 5
"""


def clicker_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and add-to-cart user counts for weekly cohorts of first-time ad clickers."""
    return audience.compute_cohort_retention(read_table(spark, data_dir, "ad_events"))


CLICKER_COHORT_RETENTION_SQL = """
WITH clickers AS (
    SELECT tenant_id, user_id, min(ts) AS first_click, date_trunc('week', min(ts))::DATE AS cohort_week FROM ad_events
    WHERE event_type = 'AD_CLICK' AND tenant_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2),
members AS (SELECT *, count(*) OVER (PARTITION BY tenant_id, cohort_week) AS cohort_size FROM clickers)
SELECT tenant_id, cohort_week, (ts::DATE - cohort_week) // 7 AS week_offset, cohort_size,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'ADD_TO_CART') AS cart_users,
       active_users / cohort_size AS retention
FROM members JOIN ad_events USING (tenant_id, user_id) WHERE ts >= first_click GROUP BY 1, 2, 3, 4
"""


def click_burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with ten or more ad clicks in a minute, who inflate campaign click counts."""
    return audience.detect_click_bursts(read_table(spark, data_dir, "ad_events"))


CLICK_BURST_USERS_SQL = """
WITH clicks AS (
    SELECT *, count(*) OVER (PARTITION BY tenant_id, user_id ORDER BY epoch_us(ts)
                             RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS size
    FROM ad_events WHERE event_type = 'AD_CLICK' AND tenant_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL)
SELECT tenant_id, user_id, max(size) AS peak_burst, min(ts) FILTER (size >= 10) AS first_burst_ts,
       count(*) FILTER (size >= 10) AS burst_clicks, count(*) AS click_count,
       count(DISTINCT campaign_id) AS campaign_count
FROM clicks GROUP BY ALL HAVING max(size) >= 10
"""


def stitch_shopper_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group guest and account ids that share sessions to avoid double-counting shoppers."""
    return stitch_identities(read_table(spark, data_dir, "ad_events"))


STITCH_SHOPPER_IDENTITIES_SQL = """
WITH RECURSIVE visits AS (
    SELECT DISTINCT tenant_id, user_id, nullif(session_id, '') AS session_id
    FROM ad_events WHERE tenant_id <> '' AND user_id <> ''),
reached AS (
    SELECT DISTINCT tenant_id, user_id, user_id AS member FROM visits
    UNION
    SELECT reached.tenant_id, reached.user_id, there.user_id
    FROM reached JOIN visits here ON here.tenant_id = reached.tenant_id AND here.user_id = member
                 JOIN visits there ON there.tenant_id = here.tenant_id AND there.session_id = here.session_id)
SELECT tenant_id, user_id, min(member) AS shopper_id, count(*) AS group_size FROM reached GROUP BY ALL
"""
