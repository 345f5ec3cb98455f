"""SQL fragments and CTEs shared across queries."""


def same_journey_sql(left: str, right: str) -> str:
    """Return a join condition matching two table aliases on non-null tenant, campaign, user and session IDs."""
    return " AND ".join(
        f"{left}.{key} = {right}.{key}"
        for key in ("tenant_id", "campaign_id", "user_id", "session_id")
    )


def facts_cte(events_table: str) -> str:
    """Return CTEs defining `facts`: the impressions, clicks and converted clicks in `events_table`."""
    return f"""
    touches AS (
        SELECT *, ts::DATE AS metric_date FROM {events_table}
        WHERE event_type IN ('AD_IMPRESSION', 'AD_CLICK')
          AND tenant_id IS NOT NULL AND campaign_id IS NOT NULL AND ts IS NOT NULL),
    facts AS (
        SELECT *, if(event_type = 'AD_CLICK', 'clicks', 'impressions') AS metric_type FROM touches
        UNION ALL
        SELECT *, 'click_to_basket' FROM touches click
        WHERE event_type = 'AD_CLICK' AND EXISTS (
            FROM {events_table} cart
            WHERE cart.event_type = 'ADD_TO_CART' AND {same_journey_sql("cart", "click")}
              AND cart.ts > click.ts AND cart.ts <= click.ts + INTERVAL 30 MINUTE))"""


def shopper_sessions_cte(events_table: str) -> str:
    """Return CTEs defining `sessions`: shopper events sessionized with a 30-minute inactivity gap."""
    return f"""
    flagged AS (
        SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS idle
        FROM {events_table} WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (idle > 1800000) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no
        FROM flagged),
    sessions AS (
        SELECT user_id, min(event_time) AS session_start, max(event_time) + 1800000 AS session_end,
               count(*) AS event_count, {VIEW_CLICK_COUNTS_SQL}, max(arrival_ts) AS last_arrival
        FROM numbered GROUP BY user_id, session_no)"""


def arrival_sessions_cte(events_table: str) -> str:
    """Return CTEs defining `sessions`: shopper events sessionized in arrival order."""
    return f"""
    placed AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY arrival_ts, seq) AS place
        FROM {events_table} WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
    flagged AS (
        SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY place) + 1800000 AS deadline FROM placed),
    numbered AS (
        SELECT *, 1 + count(*) FILTER (epoch_us(arrival_ts) // 1000 > deadline)
                      OVER (PARTITION BY user_id ORDER BY place) AS session_no
        FROM flagged),
    sessions AS (
        SELECT user_id, session_no, arg_min(seq, place) AS first_seq, arg_min(event_time, place) AS session_start,
               arg_max(event_time, place) + 1800000 AS session_end, {VIEW_CLICK_COUNTS_SQL}
        FROM numbered GROUP BY user_id, session_no)"""


def ad_sessions_cte(events_table: str) -> str:
    """Return CTEs defining `sessions`: ad events sessionized with a 30-minute inactivity gap."""
    return f"""
    flagged AS (
        SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY tenant_id, user_id, session_id ORDER BY ts)
                  AS idle
        FROM {events_table}
        WHERE tenant_id IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (idle > 1800000000)
                  OVER (PARTITION BY tenant_id, user_id, session_id ORDER BY ts) AS session_no
        FROM flagged),
    sessions AS (
        SELECT tenant_id, user_id, session_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end,
               count(*) AS event_count,
               count(*) FILTER (event_type = 'AD_IMPRESSION') AS impression_count,
               count(*) FILTER (event_type = 'AD_CLICK') AS click_count,
               count(*) FILTER (event_type = 'PRODUCT_VIEW') AS view_count,
               count(*) FILTER (event_type = 'ADD_TO_CART') AS cart_count,
               count(DISTINCT campaign_id) AS campaign_count
        FROM numbered GROUP BY tenant_id, user_id, session_id, session_no)"""


VIEW_CLICK_COUNTS_SQL = """
    count(*) FILTER (lower(event_type) = 'view') AS view_count,
    count(*) FILTER (lower(event_type) = 'click') AS click_count"""

ON_TIME_SQL = "arrival_ts <= ts + INTERVAL 10 SECOND"

AD_REJECT_REASON_SQL = """
    CASE WHEN coalesce(tenant_id, '') = '' THEN 'missing_tenant'
         WHEN coalesce(user_id, '') = '' THEN 'missing_user'
         WHEN ts IS NULL THEN 'missing_time'
         WHEN coalesce(event_type, '') NOT IN ('PRODUCT_VIEW', 'ADD_TO_CART', 'AD_IMPRESSION', 'AD_CLICK')
             THEN 'unknown_type'
         WHEN event_type IN ('AD_IMPRESSION', 'AD_CLICK') AND coalesce(campaign_id, '') = ''
             THEN 'missing_campaign' END"""

JSON_OBJECT_SQL = "CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END"

_TIMESTAMP_TZ_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"

# Defines `ad_records`: every ad log record with its decoded fields and reject_reason.
AD_RECORDS_CTE = f"""
    ad_bodies AS MATERIALIZED (SELECT *, {JSON_OBJECT_SQL} AS body FROM ad_log),
    ad_fields AS MATERIALIZED (
        SELECT *, body ->> 'tenant_id' AS tenant_id, body ->> 'campaign_id' AS campaign_id,
               body ->> 'user_id' AS user_id, body ->> 'session_id' AS session_id,
               body ->> 'product_id' AS product_id, body ->> 'event_type' AS event_type,
               CASE WHEN regexp_full_match(body ->> 'timestamp', '{_TIMESTAMP_TZ_PATTERN}')
                    THEN try_cast(body ->> 'timestamp' AS TIMESTAMPTZ) END AS ts
        FROM ad_bodies),
    ad_records AS (SELECT *, if(body IS NULL, 'malformed', {AD_REJECT_REASON_SQL}) AS reject_reason FROM ad_fields)"""

# Defines `shopper_records`: every shopper log record with its decoded fields and reject_reason.
SHOPPER_RECORDS_CTE = f"""
    shopper_bodies AS MATERIALIZED (SELECT *, {JSON_OBJECT_SQL} AS body FROM shopper_log),
    shopper_verdicts AS MATERIALIZED (
        SELECT *, CASE WHEN body IS NULL OR json_type(body, 'eventTime') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                           THEN 'malformed'
                       WHEN (body ->> 'userId') IS NULL THEN 'missing_user'
                       WHEN (body ->> 'eventTime') IS NULL THEN 'missing_time' END AS reject_reason
        FROM shopper_bodies),
    shopper_records AS (
        SELECT *, if(reject_reason IS NULL, body ->> 'userId', NULL) AS user_id,
               if(reject_reason IS NULL, body ->> 'eventType', NULL) AS event_type,
               if(reject_reason IS NULL, try_cast(body ->> 'eventTime' AS BIGINT), NULL) AS event_time
        FROM shopper_verdicts)"""
