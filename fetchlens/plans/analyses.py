"""Read-only analytics queries on the event log. See :mod:`fetchlens.analytics` for details."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fetchlens.analytics import (
    accounts,
    concurrency,
    connections,
    correlation,
    cube,
    identity,
    log_quality,
    logins,
    providers,
    report_audit,
    root_cause,
    rule_audit,
    sampling,
    sketches,
    thread_flow,
)
from fetchlens.plans import report
from fetchlens.plans.period import FIRST_WEEKLY_BUILD, LAST_DAY, LOG_END
from fetchlens.report.sessions import build_intervals_from_log
from fetchlens.sources.readers import read_events, read_rules
from fetchlens.sources.scratch import new_scratch_path
from fetchlens.sources.store import Table, publish_table

DAILY_REACH = Table("daily_reach", sketches.REACH_SKETCH_SCHEMA)


def event_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each load date for duplicates, missing fields, and invalid statuses or timestamps."""
    return log_quality.event_log_quality(read_events(spark, data_dir))


def thread_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List threads with conflicting user, account, provider or initiator values."""
    return log_quality.thread_conflicts(read_events(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving and out-of-order events per day."""
    return log_quality.late_arrival_profile(read_events(spark, data_dir))


def payload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the payload's reconstructed counts with the actual counts."""
    return report_audit.payload_reconciliation(read_events(spark, data_dir))


def row_cap_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how a row limit on the ranked daily rows would inflate the overall success rate."""
    return report_audit.row_cap_bias(report.daily_outcome_rates(spark, data_dir))


def report_history(
    spark: SparkSession,
    data_dir: str,
    first_build: date = FIRST_WEEKLY_BUILD,
    last_build: date = LAST_DAY,
) -> DataFrame:
    """Compare the metrics reported by each past weekly build with their current values."""
    return report_audit.report_history(
        read_events(spark, data_dir), first_build, last_build
    )


def outcome_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes for every combination of segment, provider name, initiator and week."""
    return cube.outcome_cube(read_events(spark, data_dir), read_rules(spark, data_dir))


def provider_scorecard(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Rank providers by unsuccessful customer attempts."""
    events = read_events(spark, data_dir)
    rules = read_rules(spark, data_dir)
    return providers.provider_scorecard(events, rules, as_of)


def provider_rolling_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling seven-day success rate per provider and day."""
    return providers.provider_rolling_success(read_events(spark, data_dir))


def provider_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consecutive days of sharply reduced provider success and count affected accounts."""
    return providers.provider_incidents(read_events(spark, data_dir))


def provider_failure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers whose daily failures are correlated."""
    return correlation.provider_failure_correlation(read_events(spark, data_dir))


def weekly_success_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the weekly change in success rate into provider rate and mix effects."""
    return root_cause.weekly_success_drivers(read_events(spark, data_dir))


def failure_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most general slices of attempts in which failures are concentrated."""
    return root_cause.failure_slices(read_events(spark, data_dir))


def account_scorecard(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Compare each account's successes with the expected count for its providers."""
    events = read_events(spark, data_dir)
    rules = read_rules(spark, data_dir)
    return accounts.account_scorecard(events, rules, as_of)


def worst_providers_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's three providers with the most unsuccessful attempts."""
    return accounts.worst_providers_per_account(read_events(spark, data_dir))


def account_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts that still have a success in each week after their first success."""
    events = read_events(spark, data_dir)
    rules = read_rules(spark, data_dir)
    return accounts.account_cohort_retention(events, rules)


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users over rolling 1-, 7- and 28-day windows, per day and segment."""
    return accounts.active_users_rolling(
        read_events(spark, data_dir), read_rules(spark, data_dir)
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and durations of thread status transitions."""
    return thread_flow.status_transitions(read_events(spark, data_dir))


def thread_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the status sequences that threads go through."""
    return thread_flow.thread_paths(read_events(spark, data_dir))


def completion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency of successful attempts per provider and initiator."""
    return thread_flow.completion_latency(read_events(spark, data_dir))


def hidden_obstacles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors that the report omits because their thread also completed."""
    return thread_flow.hidden_obstacles(read_events(spark, data_dir))


def unresolved_attempts(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """List attempts that stalled without reaching an outcome."""
    return thread_flow.unresolved_attempts(read_events(spark, data_dir), as_of)


def retry_success_by_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure retry success by the wait time after an unsuccessful attempt."""
    return connections.retry_success_by_wait(read_events(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more unsuccessful attempts per user and provider."""
    return connections.failure_streaks(read_events(spark, data_dir))


def outcomes_by_login_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successes and new login prompts by days since the previous prompt."""
    return connections.outcomes_by_login_age(read_events(spark, data_dir))


def connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each user-provider connection as working, failing or requiring a login."""
    return connections.connection_health(read_events(spark, data_dir))


def provider_session_lengths(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Compute the distribution of session durations per provider name and segment."""
    sessions = report.valid_sessions(spark, data_dir, as_of)
    return logins.provider_session_lengths(sessions, read_rules(spark, data_dir))


def session_survival(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Estimate the survival curve of login sessions per provider."""
    return logins.session_survival(report.valid_sessions(spark, data_dir, as_of))


def live_sessions_daily(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LOG_END,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count active sessions per provider and day to help detect mass logouts."""
    return logins.live_sessions_daily(
        report.valid_sessions(spark, data_dir, as_of), last_day
    )


def login_recovery_funnel(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Build each provider's funnel from login prompt to attempt, success and valid session."""
    return logins.login_recovery_funnel(
        build_intervals_from_log(read_events(spark, data_dir)), as_of
    )


def session_median_approx(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Approximate the median session duration per user, account and provider name."""
    return sketches.session_median_approx(report.valid_sessions(spark, data_dir, as_of))


def session_quantiles_approx(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Approximate all percentiles of session duration, per provider and overall."""
    return sketches.session_quantiles_approx(
        report.valid_sessions(spark, data_dir, as_of)
    )


def distinct_reach_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct threads, users and accounts."""
    daily_sketches = sketches.daily_reach_sketches(read_events(spark, data_dir))
    stored_sketches = publish_table(
        DAILY_REACH, daily_sketches, output or new_scratch_path(spark, "reach")
    )
    return sketches.reach_by_month(stored_sketches)


def failure_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the account-provider pairs with the most error events, using bounded memory."""
    return sketches.failure_heavy_hitters(read_events(spark, data_dir))


def thread_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted sample of attempts, stratified by provider and outcome."""
    return sampling.thread_review_sample(read_events(spark, data_dir))


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by shared users."""
    return identity.linked_account_groups(
        read_events(spark, data_dir), read_rules(spark, data_dir)
    )


def provider_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group provider ids linked by shared names or renames."""
    return identity.provider_identity_groups(read_events(spark, data_dir))


def attempt_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the number and duration of concurrent attempts per provider and day."""
    return concurrency.attempt_concurrency(read_events(spark, data_dir))


def segment_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each segment rule's matches and the impact of removing it."""
    return rule_audit.segment_rule_impact(
        read_events(spark, data_dir), read_rules(spark, data_dir)
    )
