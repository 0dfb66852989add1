"""Reduce each thread's status events to its *winning event*, which determines the attempt's outcome.

A completion outranks any other status, even a later one. Ties are broken by the latest
``created_at`` (nulls last), then by the highest ``event_id``. The winner is the maximum of a struct,
so each task pre-aggregates a thread to one row before the shuffle and no deduplication is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    greatest,
    struct,
    when,
)

from fetchlens.functions.outcomes import SUCCESS, has_outcome
from fetchlens.functions.times import truncate_to_date
from fetchlens.sources.schemas import EVENT, EVENT_LOG

WINNER_COLUMNS = tuple(name for name in EVENT.names if name != "thread_id")
# A connection is one user's access to one provider.
CONNECTION_KEY = ("user_id", "provider_id")


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null, in a form that is pushed down to the Parquet scan."""
    condition = col(names[0]).isNotNull()
    return condition & all_not_null(*names[1:]) if names[1:] else condition


def ranking_struct(columns: Sequence[str] = ()) -> Column:
    """Return an event as a struct whose sort order is the event ranking, with the winner greatest.

    The struct contains ``completed``, ``created_at``, ``event_id`` and the given columns.
    """
    rank_columns = ("created_at", "event_id")
    payload_columns = [name for name in columns if name not in rank_columns]
    return struct(
        has_outcome(SUCCESS).alias("completed"), *rank_columns, *payload_columns
    )


def winning_event(columns: Sequence[str] = (), among: Column | None = None) -> Column:
    """Aggregate to the greatest :func:`ranking_struct` of events matching ``among``, or null if none."""
    candidate = ranking_struct(columns)
    return F.max(candidate if among is None else when(among, candidate))


def _select_winning_events(
    events: DataFrame, required_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    columns = columns or WINNER_COLUMNS
    return (
        events.filter(all_not_null(*required_columns))
        .groupBy("thread_id")
        .agg(winning_event(columns).alias("winner"))
        .select("thread_id", *(f"winner.{name}" for name in columns))
    )


def final_threads(events: DataFrame, *columns: str) -> DataFrame:
    """Return each thread's winner among its events with a provider; null ids form one thread.

    Here and in the functions below, passing ``columns`` prunes all others from the scan and shuffle.
    """
    return _select_winning_events(events, ["provider_id"], columns)


def session_threads(events: DataFrame, *columns: str) -> DataFrame:
    """Return the winning events used for login sessions, ignoring events without a user."""
    return _select_winning_events(events, CONNECTION_KEY, columns)


def attempts(events: DataFrame, *columns: str) -> DataFrame:
    """Return one row per fetch attempt: the winning event of each thread with a non-null id."""
    return _select_winning_events(events, ["provider_id", "thread_id"], columns)


def get_dated_attempts(events: DataFrame, *columns: str) -> DataFrame:
    """Return the attempts with a non-null ``created_at``, adding the derived ``attempt_date``."""
    timestamped_attempts = attempts(events, "created_at", *columns).filter(
        all_not_null("created_at")
    )
    return timestamped_attempts.withColumn(
        "attempt_date", truncate_to_date("created_at")
    )


def compact_log(events: DataFrame) -> DataFrame:
    """Keep only each thread's winning events for rates, sessions or both."""
    has_user = all_not_null("user_id")
    log_columns = [name for name in EVENT_LOG.names if name in events.columns]
    event_columns = [name for name in log_columns if name != "thread_id"]
    winners = (
        events.filter(all_not_null("provider_id"))
        .groupBy("thread_id")
        .agg(
            winning_event(event_columns, has_user).alias("named"),
            winning_event(event_columns, ~has_user).alias("unnamed"),
        )
        .withColumn("overall", greatest("named", "unnamed"))
    )
    return (
        winners.withColumn("event", explode(array_compact(array("named", "unnamed"))))
        .select(
            "thread_id",
            "event.*",
            (col("event.event_id") == col("overall.event_id")).alias("wins_rates"),
            all_not_null("event.user_id").alias("wins_sessions"),
        )
        .filter(col("wins_rates") | col("wins_sessions"))
        .select(*log_columns, "wins_rates", "wins_sessions")
    )


def get_rate_and_session_winners(events: DataFrame) -> DataFrame:
    """Return a minimal compacted log for jobs that compute rates and sessions in one pass.

    Thread ids account for most of the data size, and downstream steps only check them for null,
    so non-null ids are replaced with an empty string.
    """
    compacted = compact_log(events.select(*EVENT.names))
    return compacted.withColumn("thread_id", when(all_not_null("thread_id"), ""))
