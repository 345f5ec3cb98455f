"""Models trained on earlier events and evaluated on a later holdout period."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.models import propensity
from clickloom.models.forecast import forecast_impressions
from clickloom.models.recommendations import recommend_products
from clickloom.models.segments import segment_shoppers
from clickloom.operators.walks import compute_product_pagerank
from clickloom.plans.dates import FORECAST_START, HOLDOUT_START
from clickloom.runtime import new_workspace_path
from clickloom.sources.tables import read_table


def click_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a click propensity model and score impressions from the last two weeks."""
    events = read_table(spark, data_dir, "ad_events")
    return propensity.train_and_score(
        events,
        propensity.CLICK,
        HOLDOUT_START,
        new_workspace_path(spark, "click-model"),
    )


def basket_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a click-to-basket propensity model and score clicks from the last two weeks."""
    events = read_table(spark, data_dir, "ad_events")
    return propensity.train_and_score(
        events,
        propensity.BASKET_TARGET,
        HOLDOUT_START,
        new_workspace_path(spark, "basket-model"),
    )


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shoppers into four segments by impression, click, product view and add-to-cart activity."""
    return segment_shoppers(
        read_table(spark, data_dir, "ad_events"), new_workspace_path(spark, "segments")
    )


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each tenant's products by PageRank on the browsing graph to identify sponsorship candidates."""
    return compute_product_pagerank(read_table(spark, data_dir, "ad_events"))


def sponsored_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products to advertise to each shopper, based on view and add-to-cart events."""
    events = read_table(spark, data_dir, "ad_events")
    return recommend_products(
        events, HOLDOUT_START, new_workspace_path(spark, "recommendations")
    )


def campaign_impression_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-week forecast of daily impressions for each active campaign, alongside the actuals."""
    events = read_table(spark, data_dir, "ad_events")
    return forecast_impressions(
        events, FORECAST_START, new_workspace_path(spark, "forecast")
    )
