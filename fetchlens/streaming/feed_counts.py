"""Hourly event counts per provider and status, computed directly from the raw feed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from fetchlens.functions.times import truncate_to_hour
from fetchlens.jobs.ingest import quarantine_invalid_lines, screened
from fetchlens.sources.counters import apply_count_deltas
from fetchlens.sources.schemas import LONG, STRING, TIMESTAMP_NTZ, build_schema
from fetchlens.sources.store import TimePartitioning, Store, Table
from fetchlens.streaming.sink import build_store_writer

STATUS_COUNTS = Table(
    "status_counts",
    build_schema(
        event_hour=TIMESTAMP_NTZ, provider_id=STRING, status=STRING, event_count=LONG
    ),
    period=TimePartitioning("event_hour", "week"),
)
# A line can be redelivered at any time, so event ids are retained indefinitely for deduplication.
COUNTED_EVENTS = Table("counted_events", build_schema(event_id=LONG))


def build_status_counts_writer(
    feed: DataFrame, log: DataFrame, root: str
) -> DataStreamWriter:
    """Quarantine invalid lines, and count each event not in the static ``log`` exactly once.

    Lines must arrive in ``received_at`` order for deduplication to keep the first delivery of
    each event.
    """
    return build_store_writer(feed, root, partial(_process_feed_batch, log=log))


def _process_feed_batch(store: Store, feed: DataFrame, log: DataFrame) -> None:
    seen_ids = store.read(COUNTED_EVENTS).union(log.select("event_id"))
    with screened(feed, seen_ids) as (lines, accepted):
        quarantine_invalid_lines(store, lines)
        store.append(COUNTED_EVENTS, accepted)
        hour = truncate_to_hour("created_at").alias("event_hour")
        increment = lit(1).alias("event_count")
        deltas = accepted.select(hour, "provider_id", "status", increment)
        apply_count_deltas(store, STATUS_COUNTS, deltas, ["event_count"])
