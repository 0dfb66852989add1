"""Ingest the raw event feed into the event log table."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from fetchlens.jobs.side_by_side import run_concurrently
from fetchlens.sources.feed import (
    is_invalid,
    assign_line_verdicts,
    select_new_events,
    parse_lines,
)
from fetchlens.sources.schemas import (
    EVENT,
    EVENT_FEED,
    EVENT_LOG,
    LONG,
    STRING,
    build_schema,
)
from fetchlens.sources.scratch import materialized
from fetchlens.sources.store import Store, Table

EVENT_LOG_TABLE = Table("events", EVENT_LOG)
QUARANTINE_TABLE = Table("quarantine", build_schema(EVENT_FEED, verdict=STRING))
VERDICTS_TABLE = Table(
    "last_verdicts",
    build_schema(build_schema(line_id=LONG, event_id=LONG, verdict=STRING), EVENT[1:]),
)
_LOG_ROW_COUNT_KEY = "log_rows"


class ValidatedFeed(NamedTuple):
    lines: DataFrame
    accepted: DataFrame


@contextmanager
def screened(feed: DataFrame, log: DataFrame) -> Iterator[ValidatedFeed]:
    """Parse the feed once and yield its lines along with the events not already in ``log``."""
    with (
        materialized(parse_lines(feed)) as lines,
        materialized(select_new_events(lines, log)) as accepted,
    ):
        yield ValidatedFeed(lines, accepted)


def quarantine_invalid_lines(store: Store, lines: DataFrame) -> None:
    """Quarantine invalid lines with their raw text and verdict, skipping any already quarantined."""
    quarantined_ids = store.read(QUARANTINE_TABLE).select("line_id")
    store.append(
        QUARANTINE_TABLE,
        lines.filter(is_invalid()).join(quarantined_ids, "line_id", "left_anti"),
    )


def get_log_row_count(store: Store) -> int:
    """Return the log's row count from the store metadata, or count the rows if none is recorded."""
    return (
        store.notes[_LOG_ROW_COUNT_KEY]
        if _LOG_ROW_COUNT_KEY in store.notes
        else store.read(EVENT_LOG_TABLE).count()
    )


def _write_and_count(
    write: Callable[[Table, DataFrame], object], events: DataFrame
) -> int:
    """Write events to the log, and count them in the same pass."""
    observation = Observation()
    write(EVENT_LOG_TABLE, events.observe(observation, count("*").alias("rows")))
    return observation.get["rows"]


def _append_to_log(store: Store, events: DataFrame) -> None:
    previous_count = get_log_row_count(store)
    store.notes[_LOG_ROW_COUNT_KEY] = previous_count + _write_and_count(
        store.append, events
    )


def initialize_log(events: DataFrame, root: str) -> None:
    """Seed the event log with existing events. Does nothing if the log already exists."""
    store = Store(events.sparkSession, root)
    if not store.has(EVENT_LOG_TABLE):
        store.notes[_LOG_ROW_COUNT_KEY] = _write_and_count(store.replace, events)
        store.commit()


def ingest_feed(feed: DataFrame, root: str) -> DataFrame:
    """Append the feed's new events to the event log, and return each line's verdict.

    The log and the quarantine table are updated in one commit. If the same feed is ingested again,
    its events are already in the log and are marked as duplicates.
    """
    store = Store(feed.sparkSession, root)
    with screened(feed, store.read(EVENT_LOG_TABLE)) as (lines, accepted):
        run_concurrently(
            store.spark,
            lambda: _append_to_log(store, accepted),
            lambda: quarantine_invalid_lines(store, lines),
            lambda: store.replace(
                VERDICTS_TABLE, assign_line_verdicts(lines, accepted)
            ),
        )
    store.commit()
    return store.read(VERDICTS_TABLE)
