"""Login sessions: how long a login lasts until the user is prompted again, and how it is used.

Durations are computed in integer tenths of an hour, so that sums, means and quantiles are exact.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    rint,
    struct,
    when,
)

from fetchlens.functions.numbers import divide_half_up
from fetchlens.functions.outcomes import LOGIN, SUCCESS, has_outcome
from fetchlens.functions.times import MINUTE, elapsed, timestamp_literal
from fetchlens.operators.sequences import aggregate_spans
from fetchlens.operators.slicing import SkewSlicer
from fetchlens.report.threads import CONNECTION_KEY, all_not_null, session_threads

SESSION_KEY = (*CONNECTION_KEY, "login_time")
SESSION_GROUP_KEY = ("user_id", "account_id", "provider_name")
_PROMPT_COLUMNS = ("account_id", "provider_name")
# Columns of a thread's winning event that are needed to build sessions.
SESSION_INPUT_COLUMNS = (
    *CONNECTION_KEY,
    *_PROMPT_COLUMNS,
    "status",
    "created_at",
    "event_id",
)

_BASE_COLUMNS = (*SESSION_KEY, "next_login_time", *_PROMPT_COLUMNS, "is_active")
_COUNT_COLUMNS = ("fetch_attempts", "successful_fetches")
INTERVAL_COLUMNS = (*_BASE_COLUMNS, "elapsed_minutes", *_COUNT_COLUMNS)
SESSION_COLUMNS = (*_BASE_COLUMNS, "session_hours", *_COUNT_COLUMNS)

MIN_SUCCESSES = 1
# A login used only once may appear active just because it has not been tried again.
MIN_ATTEMPTS_WHILE_ACTIVE = 2


def build_prompt_intervals(threads: DataFrame, slicer: SkewSlicer) -> DataFrame:
    """Return one row per login prompt in ``threads``, with fetch counts up to the next prompt.

    Both bounds are exclusive: a thread with the same timestamp as a prompt is in no interval.
    Prompts with the same timestamp are merged, taking the account and provider name from the
    highest event id. The last interval of a connection is *active* and has no upper bound.
    """
    flagged_threads = threads.filter(all_not_null("created_at")).select(
        *CONNECTION_KEY,
        "created_at",
        lit(1).alias("attempts"),
        has_outcome(SUCCESS).cast("int").alias("successes"),
        when(has_outcome(LOGIN), struct("event_id", *_PROMPT_COLUMNS)).alias("prompt"),
    )
    merge_functions = {"attempts": F.sum, "successes": F.sum, "prompt": F.max}
    timelines = slicer.cut_between_instants(
        flagged_threads, CONNECTION_KEY, merge_functions
    )

    event_time = col("created_at")
    successes = col("successes")
    in_interval = ~event_time.eqNullSafe(col("start"))
    measures = {
        "prompt": (F.max, col("prompt")),
        "fetch_attempts": (F.sum, when(in_interval, col("attempts")).otherwise(0)),
        "successful_fetches": (F.sum, when(in_interval, successes).otherwise(0)),
        "first_success_at": (F.min, when(in_interval & (successes > 0), event_time)),
    }
    return (
        aggregate_spans(
            timelines, CONNECTION_KEY, event_time, all_not_null("prompt"), measures
        )
        .filter(all_not_null("start"))
        .select(
            *CONNECTION_KEY,
            col("start").alias("login_time"),
            col("end").alias("next_login_time"),
            "prompt.account_id",
            "prompt.provider_name",
            col("end").isNull().alias("is_active"),
            *_COUNT_COLUMNS,
            "first_success_at",
        )
    )


def elapsed_minutes(as_of: datetime) -> Column:
    """Return an interval's duration in whole minutes; active intervals end at ``as_of``."""
    return elapsed(
        "login_time", coalesce("next_login_time", timestamp_literal(as_of)), MINUTE
    )


def is_login_successful() -> Column:
    """Check whether an interval has enough successes and attempts to count as a successful login."""
    meets_min_attempts = ~col("is_active") | (
        col("fetch_attempts") >= MIN_ATTEMPTS_WHILE_ACTIVE
    )
    return (col("successful_fetches") >= MIN_SUCCESSES) & meets_min_attempts


def _duration_in_tenth_hours(as_of: datetime) -> Column:
    return divide_half_up(elapsed_minutes(as_of), 6)


def is_valid_session(as_of: datetime) -> Column:
    """Check whether the login succeeded and lasted at least 0.1 hours after rounding."""
    return is_login_successful() & (_duration_in_tenth_hours(as_of) > 0)


def filter_valid_sessions(intervals: DataFrame, as_of: datetime) -> DataFrame:
    """Return the intervals that are valid sessions at ``as_of``, with their duration in hours."""
    valid_df = intervals.filter(is_valid_session(as_of))
    return valid_df.withColumn(
        "session_hours", _duration_in_tenth_hours(as_of) / 10
    ).select(*SESSION_COLUMNS)


def build_sessions(threads: DataFrame, as_of: datetime) -> DataFrame:
    """Build the valid sessions from the stored winning event of each thread."""
    return filter_valid_sessions(
        build_prompt_intervals(threads, SkewSlicer(threads)), as_of
    )


def nullify_non_prompt_names(events: DataFrame) -> DataFrame:
    """Null out the account and provider name of non-prompt events; sessions only use the prompt's."""
    return events.withColumns(
        {name: when(has_outcome(LOGIN), col(name)) for name in _PROMPT_COLUMNS}
    )


def build_intervals_from_log(events: DataFrame) -> DataFrame:
    """Build an event log's intervals, shuffling account and provider name for prompts only."""
    threads = session_threads(nullify_non_prompt_names(events), *SESSION_INPUT_COLUMNS)
    return build_prompt_intervals(threads, SkewSlicer(events))


def login_intervals(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return all intervals of an event log, valid or not, with their duration in minutes."""
    intervals = build_intervals_from_log(events).withColumn(
        "elapsed_minutes", elapsed_minutes(as_of)
    )
    return intervals.select(*INTERVAL_COLUMNS)


def valid_sessions(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return an event log's valid sessions. ``as_of`` ends active ones but does not filter events."""
    return filter_valid_sessions(build_intervals_from_log(events), as_of)


def hours_percentile(fraction: float) -> Column:
    """Return an aggregate for the discrete ``session_hours`` percentile, at rank ``ceil(n * fraction)``.

    The aggregation buffer holds one counter per distinct duration, at most 87,600 per year of log
    data, regardless of the number of sessions in a group.
    """
    return expr(f"percentile_disc({fraction}) WITHIN GROUP (ORDER BY session_hours)")


def session_stats(sessions: DataFrame) -> DataFrame:
    """Aggregate session count, duration and usage per user, account and provider name."""

    def rounded_mean(column: str) -> Column:
        tenths = rint(col(column) * 10).cast("long")
        return divide_half_up(F.sum(tenths), count("*")) / 10

    return sessions.groupBy(*SESSION_GROUP_KEY).agg(
        count("*").alias("sessions"),
        count_if("is_active").alias("active_sessions"),
        rounded_mean("session_hours").alias("avg_hours"),
        F.min("session_hours").alias("min_hours"),
        F.max("session_hours").alias("max_hours"),
        hours_percentile(0.5).alias("p50_hours"),
        rounded_mean("fetch_attempts").alias("avg_fetch_attempts"),
        rounded_mean("successful_fetches").alias("avg_successful_fetches"),
    )


def session_sort_order() -> list[Column]:
    """Return the dashboard sort order for session groups; the group key breaks ties."""
    return [desc("sessions"), *map(asc_nulls_first, SESSION_GROUP_KEY)]
