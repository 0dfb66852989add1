"""Maintain a table of daily outcome rates, partitioned by day so single days can be recomputed.

Each thread's winning event and the exact counts are stored alongside the rounded rates. A refresh
applies the changed winners to the counts as deltas, so it never recounts a day from scratch.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fetchlens.functions.numbers import percentage
from fetchlens.functions.outcomes import COUNT_COLUMNS, OUTCOMES, SUCCESS, has_outcome
from fetchlens.functions.times import truncate_to_date
from fetchlens.jobs.thread_table import update_threads
from fetchlens.report.rates import (
    DAILY_GROUP_KEY,
    RATED_OUTCOMES,
    compute_daily_outcome_rates,
    with_attempt_date,
)
from fetchlens.report.threads import all_not_null
from fetchlens.session import using_bounded_tasks
from fetchlens.sources.counters import apply_count_deltas
from fetchlens.sources.keyed_table import ChangeSet
from fetchlens.sources.schemas import DATE, DOUBLE, LONG, STRING, build_schema
from fetchlens.sources.store import TimePartitioning, Store, Table

DAILY_GROUP_SCHEMA = build_schema(
    account_id=STRING, provider_name=STRING, attempt_date=DATE, initiator=STRING
)
_PERCENTAGE_FIELDS = {outcome.pct_column: DOUBLE for outcome in RATED_OUTCOMES}
_STORED_COUNT_COLUMNS = ("winners", *COUNT_COLUMNS)
_DAY_PERIOD = TimePartitioning("attempt_date", "day")
DAILY_RATES_TABLE = Table(
    "daily_rates",
    build_schema(DAILY_GROUP_SCHEMA, attempts=LONG, **_PERCENTAGE_FIELDS),
    _DAY_PERIOD,
)
DAILY_COUNTS_TABLE = Table(
    "daily_counts",
    build_schema(DAILY_GROUP_SCHEMA, **dict.fromkeys(_STORED_COUNT_COLUMNS, LONG)),
    _DAY_PERIOD,
)
# Tracks the days whose counts have changed since their rates were last computed.
_STALE_DAYS_KEY = "stale_days"


def compute_count_deltas(changes: ChangeSet) -> DataFrame:
    """Return the count deltas that each outgoing and incoming winner applies to its daily group."""

    def to_signed_counts(winners: DataFrame, sign: int) -> DataFrame:
        flags = (lit(True), all_not_null("thread_id"), *map(has_outcome, OUTCOMES))
        counts = (flag.cast("long") * sign for flag in flags)
        return with_attempt_date(winners).select(*DAILY_GROUP_KEY, *counts)

    deltas = to_signed_counts(changes.incoming, +1).union(
        to_signed_counts(changes.outgoing, -1)
    )
    return deltas.toDF(*DAILY_GROUP_KEY, *_STORED_COUNT_COLUMNS)


def start_rates(events: DataFrame, root: str) -> DataFrame:
    """Return the rates for a full log, and store them unless ``root`` already contains rates."""
    if Store(events.sparkSession, root).has(DAILY_RATES_TABLE):
        return compute_daily_outcome_rates(events)
    return refresh_rates(events, root)


def refresh_rates(events: DataFrame, root: str) -> DataFrame:
    """Merge new and late-arriving events, recompute the affected days, and return the rates.

    A day is affected if it gains or loses a winner. This includes days left stale by a backfill of
    another date range.
    """
    store = Store(events.sparkSession, root)
    if store.has(DAILY_RATES_TABLE) and not store.has(DAILY_COUNTS_TABLE):
        raise ValueError(
            f"the rates in {root} were written without the winners behind them"
        )
    _merge_events(store, events)
    _recompute_days(store, store.notes[_STALE_DAYS_KEY])
    store.commit()
    return store.read(DAILY_RATES_TABLE)


def backfill_rates(
    events: DataFrame, root: str, start_date: date, end_date: date
) -> DataFrame:
    """Recompute ``start_date`` through ``end_date`` from the full log, and return the table.

    Events outside the range are still considered, since a completion or a later event moves its
    thread out of the range. If winners are also stored, they are updated, and any other days they
    affect are marked stale for the next refresh.
    """
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    days = [
        str(start_date + timedelta(days=offset))
        for offset in range((end_date - start_date).days + 1)
    ]
    store = Store(events.sparkSession, root)
    if store.has(DAILY_COUNTS_TABLE):
        _merge_events(store, events)
        _recompute_days(store, days)
    else:
        # An event before the range can only outrank one inside it if it is a completion.
        is_candidate = has_outcome(SUCCESS) | (
            truncate_to_date("created_at") >= start_date
        )
        store.replace_periods(
            DAILY_RATES_TABLE,
            compute_daily_outcome_rates(events.filter(is_candidate)),
            days,
        )
    store.commit()
    return store.read(DAILY_RATES_TABLE)


def _merge_events(store: Store, events: DataFrame) -> None:
    with using_bounded_tasks(events):
        affected_days = apply_count_deltas(
            store,
            DAILY_COUNTS_TABLE,
            compute_count_deltas(update_threads(store, events)),
            _STORED_COUNT_COLUMNS,
        )
    store.notes[_STALE_DAYS_KEY] = sorted(
        {*store.notes.get(_STALE_DAYS_KEY, []), *affected_days}
    )


def _recompute_days(store: Store, days: list[str]) -> None:
    pct_columns = {
        outcome.pct_column: percentage(col(outcome.count_column), col("attempts"))
        for outcome in RATED_OUTCOMES
    }
    store.replace_periods(
        DAILY_RATES_TABLE,
        store.read(DAILY_COUNTS_TABLE, days).withColumns(pct_columns),
        days,
    )
    store.notes[_STALE_DAYS_KEY] = sorted(set(store.notes[_STALE_DAYS_KEY]) - set(days))
