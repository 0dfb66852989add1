"""Incrementally maintain a table of login sessions from new and late-arriving events.

The table stores the bounds of every interval with a successful login, but not its duration. The
duration is derived at read time from the commit's ``as_of`` timestamp. Advancing ``as_of`` thus
extends active sessions, and includes those that were too short before, without rewriting any rows.

Each thread's winning event is stored twice: keyed by thread to merge incoming batches, and grouped
by connection to recompute the affected sessions. Both copies hold only the columns that sessions
need, and a batch shuffles only the time ranges it recomputes.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from fetchlens.jobs.thread_table import merge_winners, make_winner_table
from fetchlens.operators.joins import compare_versions, null_safe_join
from fetchlens.operators.slicing import EVENT_ORDER, SkewSlicer
from fetchlens.report.sessions import (
    SESSION_INPUT_COLUMNS,
    SESSION_KEY,
    build_prompt_intervals,
    is_login_successful,
    nullify_non_prompt_names,
    filter_valid_sessions,
    valid_sessions,
)
from fetchlens.report.threads import CONNECTION_KEY, all_not_null, session_threads
from fetchlens.session import using_bounded_tasks
from fetchlens.sources.keyed_table import ChangeSet, KeyedTable
from fetchlens.sources.schemas import (
    EVENT,
    BOOLEAN,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    select_fields,
    build_schema,
)
from fetchlens.sources.scratch import materialized
from fetchlens.sources.store import Store

_LOGIN_SCHEMA = build_schema(
    user_id=STRING,
    provider_id=STRING,
    login_time=TIMESTAMP_NTZ,
    next_login_time=TIMESTAMP_NTZ,
    account_id=STRING,
    provider_name=STRING,
    is_active=BOOLEAN,
    fetch_attempts=LONG,
    successful_fetches=LONG,
)
SESSIONS_TABLE = KeyedTable(
    "sessions", _LOGIN_SCHEMA, key=SESSION_KEY, group=CONNECTION_KEY
)
SESSION_THREADS_TABLE = make_winner_table("session_threads", SESSION_INPUT_COLUMNS)
TIMELINES_TABLE = KeyedTable(
    "connection_timelines",
    select_fields(EVENT, *SESSION_INPUT_COLUMNS),
    key=(*CONNECTION_KEY, *EVENT_ORDER),
    group=CONNECTION_KEY,
)
_AS_OF_KEY = "sessions_as_of"


def _get_successful_logins(threads: DataFrame) -> DataFrame:
    intervals = build_prompt_intervals(threads, SkewSlicer(threads))
    return intervals.filter(is_login_successful()).select(*_LOGIN_SCHEMA.names)


def read_sessions(store: Store) -> DataFrame:
    """Return the valid sessions, measuring active ones up to the latest update's ``as_of``."""
    as_of = (
        datetime.fromisoformat(store.notes[_AS_OF_KEY])
        if _AS_OF_KEY in store.notes
        else datetime.min
    )
    return filter_valid_sessions(SESSIONS_TABLE.read(store), as_of)


def start_sessions(events: DataFrame, as_of: datetime, root: str) -> DataFrame:
    """Return the sessions for a full log, and store them unless ``root`` already has the table."""
    if SESSIONS_TABLE.exists(Store(events.sparkSession, root)):
        return valid_sessions(events, as_of)
    return refresh_sessions(events, as_of, root)


def update_sessions(store: Store, events: DataFrame, as_of: datetime) -> None:
    """Merge one batch of events, without committing."""
    changes = merge_winners(
        store, SESSION_THREADS_TABLE, nullify_non_prompt_names(events), session_threads
    )
    if TIMELINES_TABLE.exists(store):
        _update_timelines(store, changes)
        with materialized(_find_affected_ranges(store, changes)) as affected_ranges:
            _recompute_sessions(store, affected_ranges)
    else:
        threads = SESSION_THREADS_TABLE.read(store)
        TIMELINES_TABLE.replace(store, threads)
        SESSIONS_TABLE.replace(store, _get_successful_logins(threads))
    store.notes[_AS_OF_KEY] = as_of.isoformat()


def _update_timelines(store: Store, changes: ChangeSet) -> None:
    """Apply the changes as deletes and inserts, since a new winner is always a different event."""
    values = struct(*TIMELINES_TABLE.values)
    change_columns = {
        side: when(col("side") == side, values) for side in ("old", "new")
    }
    TIMELINES_TABLE.update(
        store, changes.both(*SESSION_INPUT_COLUMNS).withColumns(change_columns)
    )


def _find_affected_ranges(store: Store, changes: ChangeSet) -> DataFrame:
    """Return the connections that gain or lose a winner, each with a ``recount_from`` timestamp.

    This is the last stored login before the earliest change, or null if there is none. That login's
    prompt is unchanged, so nothing before it can be affected.
    """
    affected_connections = (
        changes.both(*CONNECTION_KEY, "created_at")
        .filter(all_not_null("created_at"))
        .groupBy(*CONNECTION_KEY)
        .agg(F.min("created_at").alias("changed_from"))
    )
    prior_login_time = when(col("login_time") < col("changed_from"), col("login_time"))
    return (
        null_safe_join(
            SESSIONS_TABLE.read(store, among=affected_connections),
            affected_connections,
            CONNECTION_KEY,
        )
        .unionByName(affected_connections, allowMissingColumns=True)
        .groupBy(*CONNECTION_KEY)
        .agg(F.max(prior_login_time).alias("recount_from"))
    )


def _recompute_sessions(store: Store, affected_ranges: DataFrame) -> None:
    """Recompute sessions in the affected ranges, and apply any inserts, updates and deletes.

    A connection whose hash collides with an affected one is also recomputed, with no net change.
    """

    def read_affected_rows(table: KeyedTable, time_column: str) -> DataFrame:
        return table.read(
            store,
            affected_ranges,
            where=col(time_column) >= coalesce("recount_from", time_column),
        )

    with materialized(read_affected_rows(TIMELINES_TABLE, "created_at")) as threads:
        _apply_diff(
            store,
            SESSIONS_TABLE,
            read_affected_rows(SESSIONS_TABLE, "login_time"),
            _get_successful_logins(threads),
        )


def _apply_diff(
    store: Store, table: KeyedTable, before: DataFrame, after: DataFrame
) -> None:
    diff = compare_versions(before, after.select(*before.columns), table.key)
    table.update(store, diff.filter(col("change_kind") != "kept"))


def refresh_sessions(events: DataFrame, as_of: datetime, root: str) -> DataFrame:
    """Merge new and late-arriving events, and return the valid sessions at the new ``as_of``."""
    store = Store(events.sparkSession, root)
    with using_bounded_tasks(events):
        update_sessions(store, events, as_of)
    store.commit()
    return read_sessions(store)
