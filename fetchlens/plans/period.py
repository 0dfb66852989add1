"""Default reporting period for the named queries.

The log covers the first quarter of 2025, and the feed covers the following week. All times are UTC.
"""

from datetime import date, datetime

LOG_END = datetime(2025, 4, 1)
FEED_END = datetime(2025, 4, 8)
FIRST_WEEKLY_BUILD = date(2025, 1, 6)
LAST_DAY = date(2025, 3, 31)

# Models are trained on data before these cutoffs and evaluated on the data that follows.
MODEL_SPLIT = datetime(2025, 3, 1)
FORECAST_START = date(2025, 3, 18)

# Users with no rows loaded since this cutoff are considered dormant.
RETENTION_START = datetime(2025, 3, 1)
