"""Session lifetimes and login prompt conversion for each provider.

Session lengths are multiples of 0.1 hours, so a window over a provider's distinct lengths holds
at most 87,600 rows per year of log data.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    inline,
    lead,
    least,
    lit,
    product,
    struct,
    try_divide,
)

from fetchlens.functions.numbers import sum_columns
from fetchlens.functions.times import (
    SECOND,
    truncate_to_date,
    explode_date_range,
    elapsed,
)
from fetchlens.operators.quantiles import compute_exact_percentiles
from fetchlens.report.segments import with_segment
from fetchlens.report.sessions import hours_percentile, is_valid_session
from fetchlens.sources.scratch import materialize

# Bucket bounds in hours: lower inclusive, upper exclusive.
SESSION_LENGTH_BUCKETS = {
    "under_day": (0, 24),
    "under_week": (24, 168),
    "under_month": (168, 720),
    "longer": (720, float("inf")),
}


def provider_session_lengths(sessions: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the session length distribution per provider name and segment, across all users."""
    hours = col("session_hours")
    bucket_counts = [
        count_if((hours >= low) & (hours < high)).alias(name)
        for name, (low, high) in SESSION_LENGTH_BUCKETS.items()
    ]
    return (
        with_segment(sessions, rules)
        .groupBy("provider_name", "seg")
        .agg(
            count("*").alias("sessions"),
            count_if("is_active").alias("active_sessions"),
            count_distinct("user_id").alias("users"),
            *(hours_percentile(p / 100).alias(f"p{p}_hours") for p in (25, 50, 90)),
            *bucket_counts,
        )
    )


def session_survival(sessions: DataFrame) -> DataFrame:
    """Compute each provider's Kaplan-Meier survival curve; active sessions are right-censored."""
    provider_window = Window.partitionBy("provider_id")
    cumulative_window = provider_window.orderBy("session_hours")
    shorter_sessions = F.sum("sessions").over(cumulative_window) - col("sessions")
    return (
        sessions.groupBy("provider_id", "session_hours")
        .agg(count("*").alias("sessions"), count_if(~col("is_active")).alias("ended"))
        .withColumn(
            "at_risk", F.sum("sessions").over(provider_window) - shorter_sessions
        )
        .filter(col("ended") > 0)
        .select("provider_id", "session_hours", "at_risk", "ended")
        .withColumn(
            "survival",
            product(1 - col("ended") / col("at_risk")).over(cumulative_window),
        )
    )


def live_sessions_daily(sessions: DataFrame, end_date: date) -> DataFrame:
    """Return each provider's active sessions at the start of each day and the daily logout rate.

    Each session emits deltas only on its open and close dates; a running sum covers the rest.
    """
    delta_cols = ("opened", "closed", "logouts")
    opened_on = truncate_to_date("login_time")
    closed_on = truncate_to_date("next_login_time")

    def make_delta(day: Column, **flags: Column | bool) -> Column:
        counts = (
            lit(flags.get(name, False)).cast("long").alias(name) for name in delta_cols
        )
        return struct(day.alias("session_date"), *counts)

    deltas = array(
        make_delta(opened_on, opened=True),
        make_delta(closed_on, closed=True, logouts=closed_on > opened_on),
    )
    group_keys = ["provider_id", "session_date"]
    daily_deltas = (
        sessions.select("provider_id", inline(deltas))
        .groupBy(*group_keys)
        .agg(*sum_columns(*delta_cols))
    )
    provider_window = Window.partitionBy("provider_id").orderBy("session_date")
    fill_until = least(
        date_sub(lead("session_date").over(provider_window), 1), lit(end_date)
    )
    is_change_date = (col("session_date") == col("changed_on")).cast("long")
    net_change = col("opened") - col("closed")
    return (
        daily_deltas.withColumns(
            {"changed_on": col("session_date"), "until": fill_until}
        )
        .withColumn("session_date", explode_date_range("changed_on", "until"))
        .withColumns({name: col(name) * is_change_date for name in delta_cols})
        .withColumn(
            "live_at_start", F.sum(net_change).over(provider_window) - net_change
        )
        .withColumn("logout_share", try_divide("logouts", "live_at_start"))
        .select(*group_keys, "live_at_start", "opened", "closed", "logout_share")
    )


def login_recovery_funnel(intervals: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each provider's funnel from login prompt to attempt, success and valid session.

    The result also includes the median time from prompt to first success.
    """
    wait_seconds = elapsed("login_time", "first_success_at", SECOND)
    counts_by_wait = materialize(
        intervals.groupBy("provider_id", wait_seconds.alias("wait")).agg(
            count("*").alias("prompts"),
            count_if(col("fetch_attempts") > 0).alias("tried"),
            count_if(col("successful_fetches") > 0).alias("recovered"),
            count_if(is_valid_session(as_of)).alias("confirmed"),
        )
    )
    funnel = counts_by_wait.groupBy("provider_id").agg(
        *sum_columns(*counts_by_wait.columns[2:])
    )
    medians = compute_exact_percentiles(
        counts_by_wait,
        ["provider_id"],
        "wait",
        {"p50_wait_seconds": 50},
        weight="recovered",
    )
    return funnel.join(medians.drop("size"), "provider_id", "left")
