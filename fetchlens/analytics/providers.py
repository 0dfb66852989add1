"""Provider rankings, success rate trends and incident detection.

Per-provider windows run over daily aggregates, so they hold one row per day regardless of volume.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    lead,
    row_number,
    try_divide,
    unix_date,
    when,
)

from fetchlens.functions.numbers import exact_product, sum_columns
from fetchlens.functions.outcomes import (
    COUNT_COLUMNS,
    OUTCOMES,
    SUCCESS,
    outcome_counts,
)
from fetchlens.functions.times import explode_date_range
from fetchlens.operators.joins import null_safe_join
from fetchlens.operators.ranking import with_global_rank
from fetchlens.report.segments import CUSTOMER, with_segment
from fetchlens.report.sessions import hours_percentile, build_sessions
from fetchlens.report.threads import (
    get_rate_and_session_winners,
    get_dated_attempts,
    all_not_null,
)
from fetchlens.sources.scratch import materialize

PROVIDER_DAY_KEY = ("provider_id", "attempt_date")

INCIDENT_BASELINE_DAYS = 14
INCIDENT_MIN_ATTEMPTS = 5
INCIDENT_MIN_BASELINE_ATTEMPTS = 20


def provider_daily_counts(events: DataFrame) -> DataFrame:
    """Count attempts and outcomes per provider and day, omitting days with no attempts."""
    dated_attempts = get_dated_attempts(events, "provider_id", "status")
    return dated_attempts.groupBy(*PROVIDER_DAY_KEY).agg(*outcome_counts(*OUTCOMES))


def calendar_window(*keys: str) -> WindowSpec:
    """Return a window ordered by ``attempt_date`` whose range frames are in calendar days."""
    return Window.partitionBy(*keys).orderBy(unix_date("attempt_date"))


def provider_scorecard(
    events: DataFrame, rules: DataFrame, as_of: datetime
) -> DataFrame:
    """Rank providers by unsuccessful customer attempts, with outcome and session metrics."""

    def filter_customers(df: DataFrame) -> DataFrame:
        return with_segment(df, rules).filter(col("seg") == CUSTOMER)

    winning_events = materialize(get_rate_and_session_winners(events))
    account_counts = (
        winning_events.filter(col("wins_rates") & all_not_null("thread_id"))
        .groupBy("provider_id", "account_id")
        .agg(*outcome_counts(*OUTCOMES))
    )
    outcome_stats = (
        filter_customers(account_counts)
        .groupBy("provider_id")
        .agg(
            *sum_columns(*COUNT_COLUMNS),
            count("*").alias("accounts"),
            count_if(col("successes") == 0).alias("unserved_accounts"),
            (F.sum("successes") / F.sum("attempts")).alias("success_rate"),
        )
    )
    session_stats = (
        filter_customers(build_sessions(winning_events.filter("wins_sessions"), as_of))
        .groupBy("provider_id")
        .agg(count("*").alias("sessions"), hours_percentile(0.5).alias("p50_hours"))
    )
    scorecard = outcome_stats.join(session_stats, "provider_id", "left").fillna(
        {"sessions": 0}
    )
    unsuccessful_attempts = col("attempts") - col("successes")
    ranked = with_global_rank(
        scorecard, [unsuccessful_attempts.desc(), asc("provider_id")]
    )
    return ranked.select("provider_id", "place", *scorecard.columns[1:])


def provider_rolling_success(events: DataFrame) -> DataFrame:
    """Return a gap-filled daily series per provider with a trailing 7-day success rate."""
    provider_window = calendar_window("provider_id")
    observed_date = col("observed_date")
    fill_until = coalesce(
        date_sub(lead("attempt_date").over(provider_window), 1), "attempt_date"
    )
    count_cols = ("attempts", "successes")

    def zero_fill_gaps(name: str) -> Column:
        return (
            when(col("attempt_date") == observed_date, col(name))
            .otherwise(0)
            .alias(name)
        )

    return (
        provider_daily_counts(events)
        .withColumns({"observed_date": col("attempt_date"), "until": fill_until})
        .withColumn("attempt_date", explode_date_range(observed_date, "until"))
        .select(*PROVIDER_DAY_KEY, *map(zero_fill_gaps, count_cols))
        .withColumns(
            {
                f"{name}_7d": F.sum(name).over(provider_window.rangeBetween(-6, 0))
                for name in count_cols
            }
        )
        .withColumn("success_rate_7d", try_divide("successes_7d", "attempts_7d"))
    )


def provider_incidents(events: DataFrame) -> DataFrame:
    """Find consecutive days when a provider's success rate was below half its 14-day baseline."""
    daily_account_counts = (
        get_dated_attempts(events, "provider_id", "account_id", "status")
        .groupBy(*PROVIDER_DAY_KEY, "account_id")
        .agg(*outcome_counts(SUCCESS))
    )
    provider_window = calendar_window("provider_id")
    baseline_window = provider_window.rangeBetween(-INCIDENT_BASELINE_DAYS, -1)
    daily_attempts = col("attempts")
    daily_successes = col("successes")
    baseline_attempts = F.sum("attempts").over(baseline_window)
    baseline_successes = F.sum("successes").over(baseline_window)
    is_incident_day = (
        (daily_attempts >= INCIDENT_MIN_ATTEMPTS)
        & (baseline_attempts >= INCIDENT_MIN_BASELINE_ATTEMPTS)
        & (
            exact_product(daily_successes * 2, baseline_attempts)
            < exact_product(baseline_successes, daily_attempts)
        )
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    island_id = unix_date("attempt_date") - row_number().over(provider_window)
    incident_days = (
        daily_account_counts.groupBy(*PROVIDER_DAY_KEY)
        .agg(*sum_columns("attempts", "successes"))
        .withColumn("is_bad", is_incident_day)
        .filter("is_bad")
        .select(*PROVIDER_DAY_KEY, island_id.alias("run"))
    )
    affected_account_id = when(daily_successes < daily_attempts, col("account_id"))
    return (
        null_safe_join(daily_account_counts, incident_days, PROVIDER_DAY_KEY)
        .groupBy("provider_id", "run")
        .agg(
            F.min("attempt_date").alias("first_day"),
            F.max("attempt_date").alias("last_day"),
            *sum_columns("attempts", "successes"),
            count_distinct(affected_account_id).alias("accounts_hit"),
        )
        .drop("run")
    )
