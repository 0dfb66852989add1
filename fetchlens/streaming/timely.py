"""Late-event filter for the monitoring jobs."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

MAX_LAG = timedelta(hours=24)


def is_within_max_lag() -> Column:
    """Return whether an event's ingestion lag is between zero and :data:`MAX_LAG`, inclusive.

    With this filter, and events arriving in ``loaded_at`` order, lateness depends only on the
    event itself and not on micro-batch boundaries.
    """
    return (col("loaded_at") - col("created_at")).between(timedelta(0), MAX_LAG)
