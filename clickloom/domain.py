"""Clickstream event types, metric types, keys and default business rules."""

from datetime import timedelta

# Event types that producers send.
PRODUCT_VIEW = "PRODUCT_VIEW"
ADD_TO_CART = "ADD_TO_CART"
AD_IMPRESSION = "AD_IMPRESSION"
AD_CLICK = "AD_CLICK"
EVENT_TYPES = (PRODUCT_VIEW, ADD_TO_CART, AD_IMPRESSION, AD_CLICK)

# Maps each count column in sessions and shopper profiles to its event type.
EVENT_COUNTERS = {
    "impression_count": AD_IMPRESSION,
    "click_count": AD_CLICK,
    "view_count": PRODUCT_VIEW,
    "cart_count": ADD_TO_CART,
}

# Campaign metrics and the fact type that each one counts.
IMPRESSIONS = "impressions"
CLICKS = "clicks"
CLICK_TO_BASKET = "click_to_basket"
FACT_TYPES = {
    IMPRESSIONS: "CAMPAIGN_IMPRESSION",
    CLICKS: "CAMPAIGN_CLICK",
    CLICK_TO_BASKET: "CAMPAIGN_CLICK_TO_BASKET",
}
METRIC_TYPES = tuple(FACT_TYPES)
# The streaming pipeline also counts clicks matched to an impression.
MATCHED_CLICKS = "matched_clicks"

# Keys in an event's free-form context map that reports recognize.
CONTEXT_FIELDS = ("page", "device", "referrer")

# Composite keys. All IDs are scoped to a tenant.
CAMPAIGN_KEY = ("tenant_id", "campaign_id")
SHOPPER_KEY = ("tenant_id", "user_id")
SESSION_KEY = ("tenant_id", "user_id", "session_id")
JOURNEY_KEY = ("tenant_id", "campaign_id", "user_id", "session_id")
SERIES_KEY = ("tenant_id", "campaign_id", "metric_type")
METRIC_KEY = ("tenant_id", "campaign_id", "metric_date", "metric_type")
# Events have no ID, so rows matching on all these columns are treated as duplicates from producer retries.
EVENT_DEDUP_KEY = (
    "tenant_id",
    "event_type",
    "campaign_id",
    "product_id",
    "user_id",
    "session_id",
    "ts",
)

# Event log defaults.
DEFAULT_STREAM = "input-event-stream"
DEFAULT_PARTITION_KEY = "user-1"
DEFAULT_SHARDS = 3
LOG_PERIOD = timedelta(days=1)
LOG_RETENTION = timedelta(hours=168)

# Default business rules.
SESSION_GAP = timedelta(minutes=30)
ATTRIBUTION_WINDOW = timedelta(minutes=30)
ALLOWED_LATENESS = timedelta(seconds=10)
RECENT_DAYS = 30
