"""Incrementally maintain the report tables from late, duplicate and out-of-order events.

Events count no matter how late they arrive, so a watermark could never evict a thread's state.
State is therefore kept in the stored table of winning events rather than in Spark's state store,
and each micro-batch writes only the changes.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fetchlens.functions.outcomes import COUNT_COLUMNS
from fetchlens.jobs.rate_table import DAILY_GROUP_SCHEMA, compute_count_deltas
from fetchlens.jobs.session_table import update_sessions
from fetchlens.jobs.thread_table import merge_winners, update_threads, make_winner_table
from fetchlens.report.rates import RATE_INPUT_COLUMNS
from fetchlens.report.segments import with_segment
from fetchlens.report.threads import attempts
from fetchlens.sources.counters import apply_count_deltas
from fetchlens.sources.schemas import LONG, build_schema
from fetchlens.sources.store import TimePartitioning, Store, Table
from fetchlens.streaming.sink import build_store_writer

ATTEMPTS = make_winner_table("attempts", RATE_INPUT_COLUMNS)
DAILY_OUTCOMES = Table(
    "daily_outcomes",
    build_schema(DAILY_GROUP_SCHEMA, **dict.fromkeys(COUNT_COLUMNS, LONG)),
    period=TimePartitioning("attempt_date", "week"),
)


def maintain_threads(events: DataFrame, root: str) -> DataStreamWriter:
    """Upsert the changed winning events after each micro-batch."""
    return build_store_writer(events, root, update_threads)


def maintain_sessions(
    events: DataFrame, root: str, as_of: datetime | None = None
) -> DataStreamWriter:
    """Insert, update and delete login sessions after each micro-batch.

    Active sessions run until ``as_of``, which defaults to the latest batch's processing time.
    """

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        update_sessions(store, batch_df, as_of or datetime.now(UTC))

    return build_store_writer(events, root, process_batch)


def maintain_daily_outcomes(events: DataFrame, root: str) -> DataStreamWriter:
    """Maintain exact daily outcome counts, reassigning attempts whose winning event changes."""
    return build_store_writer(events, root, _update_daily_outcomes)


def read_daily_outcomes(store: Store, rules: DataFrame) -> DataFrame:
    """Return the current counts. Segments are added on read, so rule changes need no replay."""
    return with_segment(store.read(DAILY_OUTCOMES), rules).drop("rule_no")


def _update_daily_outcomes(store: Store, events: DataFrame) -> None:
    changes = merge_winners(store, ATTEMPTS, events, attempts)
    apply_count_deltas(
        store, DAILY_OUTCOMES, compute_count_deltas(changes), COUNT_COLUMNS
    )
