"""Reference dates and periods for the predefined queries."""

from datetime import date, timedelta

from clickloom.functions.times import DAY, WEEK, utc_midnight

TODAY = date(2025, 5, 31)

# Models hold out the last two weeks, including today, and the forecast covers the last week.
HOLDOUT_START = utc_midnight(TODAY + DAY - 2 * WEEK)
FORECAST_START = TODAY + DAY - WEEK

# Queries publish two months of data at once, so their logs use long periods, longer still if no job consumes them.
BULK_PERIOD = timedelta(weeks=1)
UNREAD_BULK_PERIOD = timedelta(weeks=4)
