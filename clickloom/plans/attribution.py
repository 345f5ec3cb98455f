"""Attribution of clicks, baskets and revenue to campaigns."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import attribution, revenue, walks
from clickloom.plans.shared_sql import facts_cte, same_journey_sql
from clickloom.sources.tables import read_table

_BY_TYPE = """
    impressions AS (FROM ad_events WHERE event_type = 'AD_IMPRESSION'),
    clicks AS (FROM ad_events WHERE event_type = 'AD_CLICK'),
    carts AS (FROM ad_events WHERE event_type = 'ADD_TO_CART')"""

_ATTRIBUTED_CARTS = f"""
    attributed AS (
        SELECT cart.seq, cart.tenant_id, cart.campaign_id, cart.ts, coalesce(cart.amount, 0) AS amount,
               bool_or(click.product_id = cart.product_id) AS same_product
        FROM carts cart JOIN clicks click
          ON {same_journey_sql("cart", "click")} AND click.ts < cart.ts AND click.ts >= cart.ts - INTERVAL 30 MINUTE
        GROUP BY ALL)"""


def attribute_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ad click to the latest preceding impression in the same campaign and session."""
    return attribution.match_impressions(read_table(spark, data_dir, "ad_events"))


ATTRIBUTE_IMPRESSIONS_SQL = f"""
WITH {_BY_TYPE}
SELECT click.seq AS click_seq, click.tenant_id, click.campaign_id, click.ts AS click_ts,
       seen.seq AS impression_seq, seen.ts AS impression_ts
FROM clicks click LEFT JOIN impressions seen ON {same_journey_sql("seen", "click")} AND seen.ts < click.ts
QUALIFY row_number() OVER (PARTITION BY click.seq ORDER BY seen.ts DESC, seen.seq DESC) = 1
"""


def attribute_click_to_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks followed by a cart addition within the tenant's attribution window."""
    settings = read_table(spark, data_dir, "tenant_settings")
    return attribution.match_carts(read_table(spark, data_dir, "ad_events"), settings)


ATTRIBUTE_CLICK_TO_BASKET_SQL = f"""
WITH {_BY_TYPE},
timed AS (
    SELECT clicks.*, coalesce(attribution_minutes, 30) AS window_minutes
    FROM clicks LEFT JOIN tenant_settings USING (tenant_id))
SELECT click.seq AS click_seq, click.tenant_id, click.campaign_id, click.ts AS click_ts, window_minutes,
       first(cart.seq ORDER BY cart.ts, cart.seq) AS cart_seq, min(cart.ts) AS cart_ts, count(*) AS cart_count
FROM timed click JOIN carts cart
  ON {same_journey_sql("cart", "click")} AND cart.ts > click.ts AND cart.ts <= click.ts + to_minutes(window_minutes)
GROUP BY ALL
"""


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per campaign at each stage of the ordered impression-click-basket funnel."""
    return attribution.compute_funnel(read_table(spark, data_dir, "ad_events"))


CAMPAIGN_FUNNEL_SQL = f"""
WITH {facts_cte("ad_events")},
journeys AS (
    SELECT seen.tenant_id, seen.campaign_id, bool_or(later.metric_type = 'clicks') AS has_clicked,
           bool_or(later.metric_type = 'click_to_basket') AS has_converted
    FROM facts seen LEFT JOIN (FROM facts WHERE metric_type <> 'impressions') later
      ON {same_journey_sql("later", "seen")} AND later.ts > seen.ts
    WHERE seen.metric_type = 'impressions' AND seen.user_id IS NOT NULL AND seen.session_id IS NOT NULL
    GROUP BY seen.tenant_id, seen.campaign_id, seen.user_id, seen.session_id)
SELECT tenant_id, campaign_id, count(*) AS seen, count(*) FILTER (has_clicked) AS clicked,
       count(*) FILTER (has_converted) AS basketed, clicked / seen AS click_rate,
       basketed / nullif(clicked, 0) AS basket_rate
FROM journeys GROUP BY 1, 2
"""


def attribution_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each campaign's conversions for attribution windows from one minute to one day."""
    return attribution.compute_window_sensitivity(
        read_table(spark, data_dir, "ad_events")
    )


ATTRIBUTION_WINDOW_SENSITIVITY_SQL = f"""
WITH {_BY_TYPE},
judged AS (
    SELECT *, EXISTS (FROM carts cart WHERE {same_journey_sql("cart", "click")} AND cart.ts > click.ts
                                        AND cart.ts <= click.ts + to_minutes(window_minutes)) AS converted
    FROM clicks click, unnest([1, 5, 30, 120, 1440]) windows(window_minutes)
    WHERE tenant_id IS NOT NULL AND campaign_id IS NOT NULL AND ts IS NOT NULL)
SELECT tenant_id, campaign_id, window_minutes, count(*) AS click_count, count(*) FILTER (converted) AS converted_clicks,
       count(DISTINCT user_id) FILTER (converted) AS converted_users
FROM judged GROUP BY ALL
"""


def approx_basket_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate click-to-basket delay quantiles per campaign, to help choose the attribution window."""
    return attribution.estimate_basket_delay_quantiles(
        read_table(spark, data_dir, "ad_events")
    )


def attributed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click-attributed cart revenue per campaign and day, in total and for the advertised product."""
    return revenue.compute_daily_revenue(read_table(spark, data_dir, "ad_events"))


ATTRIBUTED_REVENUE_SQL = f"""
WITH {_BY_TYPE}, {_ATTRIBUTED_CARTS}
SELECT tenant_id, campaign_id, ts::DATE AS cart_date, count(*) AS cart_count, sum(amount)::DECIMAL(28, 2) AS revenue,
       sum(if(same_product, amount, 0))::DECIMAL(28, 2) AS same_product_revenue
FROM attributed GROUP BY ALL
"""


def return_on_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's ROAS: attributed revenue divided by billed spend."""
    campaign_spend = read_table(spark, data_dir, "campaign_spend")
    return revenue.compute_roas(
        read_table(spark, data_dir, "ad_events"), campaign_spend
    )


RETURN_ON_AD_SPEND_SQL = f"""
WITH {_BY_TYPE}, {_ATTRIBUTED_CARTS},
income AS (SELECT tenant_id, campaign_id, sum(amount) AS earned FROM attributed GROUP BY ALL),
costs AS (
    SELECT tenant_id, campaign_id, sum(spend) AS billed FROM (SELECT DISTINCT * FROM campaign_spend)
    WHERE tenant_id IS NOT NULL AND campaign_id IS NOT NULL GROUP BY ALL)
SELECT tenant_id, campaign_id, coalesce(earned, 0)::DECIMAL(28, 2) AS revenue,
       coalesce(billed, 0)::DECIMAL(28, 2) AS spend, if(billed > 0, revenue::DOUBLE / billed::DOUBLE, NULL) AS roas
FROM income FULL JOIN costs USING (tenant_id, campaign_id)
"""


def last_click_across_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cart addition to the shopper's last ad click in any session, with a seven-day lookback."""
    return revenue.attribute_last_click(read_table(spark, data_dir, "ad_events"))


LAST_CLICK_ACROSS_SESSIONS_SQL = f"""
WITH {_BY_TYPE}
SELECT cart.seq AS cart_seq, cart.tenant_id, cart.amount, click.seq AS click_seq, click.campaign_id,
       if(click.seq IS NOT NULL, coalesce(click.session_id = cart.session_id, false), NULL) AS same_session
FROM carts cart LEFT JOIN clicks click
  ON click.tenant_id = cart.tenant_id AND click.user_id = cart.user_id AND click.campaign_id IS NOT NULL
 AND click.ts < cart.ts AND click.ts >= cart.ts - INTERVAL 7 DAY
WHERE cart.tenant_id IS NOT NULL AND cart.user_id IS NOT NULL AND cart.ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cart.seq ORDER BY click.ts DESC, click.seq DESC) = 1
"""


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute carts and revenue to campaigns, crediting each impression and click of the prior week equally."""
    return revenue.attribute_multi_touch(read_table(spark, data_dir, "ad_events"))


MULTI_TOUCH_ATTRIBUTION_SQL = f"""
WITH {_BY_TYPE},
shares AS (
    SELECT touch.tenant_id, touch.campaign_id, coalesce(cart.amount, 0)::DOUBLE AS amount,
           1 / count(*) OVER (PARTITION BY cart.seq) AS share
    FROM carts cart JOIN (FROM impressions UNION ALL FROM clicks) touch
      ON touch.tenant_id = cart.tenant_id AND touch.user_id = cart.user_id AND touch.campaign_id IS NOT NULL
     AND touch.ts < cart.ts AND touch.ts >= cart.ts - INTERVAL 7 DAY)
SELECT tenant_id, campaign_id, sum(share) AS credited_carts, sum(share * amount) AS credited_revenue
FROM shares GROUP BY ALL
"""


def view_through_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cart additions of products that the shopper saw advertised in the prior day but did not click."""
    return revenue.attribute_view_through(read_table(spark, data_dir, "ad_events"))


VIEW_THROUGH_BASKETS_SQL = f"""
WITH {_BY_TYPE},
viewed AS (
    SELECT cart.seq, cart.tenant_id, cart.user_id, coalesce(cart.amount, 0) AS amount,
           last(touch.campaign_id ORDER BY touch.ts, touch.seq) AS campaign_id
    FROM carts cart JOIN (FROM impressions UNION ALL FROM clicks) touch
      ON touch.tenant_id = cart.tenant_id AND touch.user_id = cart.user_id AND touch.product_id = cart.product_id
     AND touch.campaign_id IS NOT NULL AND touch.ts < cart.ts AND touch.ts >= cart.ts - INTERVAL 24 HOUR
    GROUP BY ALL HAVING bool_and(touch.event_type = 'AD_IMPRESSION'))
SELECT tenant_id, campaign_id, count(*) AS cart_count, count(DISTINCT user_id) AS user_count,
       sum(amount)::DECIMAL(28, 2) AS revenue
FROM viewed GROUP BY ALL
"""


def markov_page_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion probability with and without each page that shows ads."""
    return walks.compute_page_removal_effects(read_table(spark, data_dir, "ad_events"))
