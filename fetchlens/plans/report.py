"""Queries for the dashboard report and its intermediate steps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fetchlens.jobs import dashboard
from fetchlens.jobs.export_history import REJECTED_EXPORTS_TABLE
from fetchlens.operators.ranking import filter_top_tiers, with_global_rank
from fetchlens.plans.period import LOG_END
from fetchlens.report import exports, payloads, rates, segments, sessions, threads
from fetchlens.sources.readers import (
    get_events_path,
    read_events,
    read_rate_exports,
    read_rules,
    read_session_exports,
)
from fetchlens.sources.scratch import new_scratch_path
from fetchlens.sources.store import publish_table

TOP_ROWS = 100_000


def _build_daily_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.build_daily_payload(
        daily_outcome_rates(spark, data_dir), read_rules(spark, data_dir)
    )


def dashboard_build(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LOG_END,
    output: str | None = None,
) -> DataFrame:
    """Publish the daily and session payloads from the event log and return a run summary."""
    output = output or new_scratch_path(spark, "dashboard")
    rules = read_rules(spark, data_dir)
    return dashboard.build_dashboard(
        spark, get_events_path(data_dir), rules, as_of, output
    )


def daily_payload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the compact daily outcome counts as JSON and return the written rows."""
    payload = _build_daily_payload(spark, data_dir)
    return publish_table(
        dashboard.DAILY_PAYLOAD_TABLE,
        payload,
        output or new_scratch_path(spark, "daily-payload"),
    )


def session_payload(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LOG_END,
    output: str | None = None,
) -> DataFrame:
    """Write the compact session statistics as JSON and return the written rows."""
    stats = session_stats(spark, data_dir, as_of)
    payload = payloads.build_session_payload(stats, read_rules(spark, data_dir))
    return publish_table(
        dashboard.SESSION_PAYLOAD_TABLE,
        payload,
        output or new_scratch_path(spark, "session-payload"),
    )


def daily_payload_from_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert rate exports to the daily payload and write a table of rejected exports."""
    rate_exports = read_rate_exports(spark, data_dir)
    rejected = exports.find_rejected_rate_exports(rate_exports)
    publish_table(
        REJECTED_EXPORTS_TABLE,
        rejected,
        output or new_scratch_path(spark, "refused-exports"),
    )
    payload = exports.daily_payload_from_exports(
        rate_exports, read_rules(spark, data_dir)
    )
    return payload.drop("exported_at")


def refused_rate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rate exports that fail validation, with the rejection reason."""
    return exports.find_rejected_rate_exports(read_rate_exports(spark, data_dir))


def session_payload_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert session exports to the session payload, skipping malformed records."""
    session_exports = read_session_exports(spark, data_dir)
    rules = read_rules(spark, data_dir)
    return exports.session_payload_from_exports(session_exports, rules).drop(
        "exported_at"
    )


def final_thread_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events to the one that determines each thread's final status."""
    return threads.final_threads(read_events(spark, data_dir))


def daily_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five outcome percentages per account, provider name, day and initiator."""
    return rates.compute_daily_outcome_rates(read_events(spark, data_dir))


def login_intervals(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Pair each login prompt with the next, and count the attempts and successes in between."""
    return sessions.login_intervals(read_events(spark, data_dir), as_of)


def valid_sessions(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Return the intervals with a successful login, with their duration in hours."""
    return sessions.valid_sessions(read_events(spark, data_dir), as_of)


def session_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Aggregate session duration and usage per user, account and provider name."""
    return sessions.session_stats(valid_sessions(spark, data_dir, as_of))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every account by the segment rules."""
    return segments.get_account_segments(
        read_events(spark, data_dir), read_rules(spark, data_dir)
    )


def top_daily_groups(
    spark: SparkSession, data_dir: str, limit: int = TOP_ROWS
) -> DataFrame:
    """Return the top daily groups, ranked by descending success rate."""
    candidates = filter_top_tiers(
        daily_outcome_rates(spark, data_dir), rates.RANKING_COLUMNS, limit
    )
    return with_global_rank(candidates, rates.daily_sort_order(), limit)


def top_session_groups(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END, limit: int = TOP_ROWS
) -> DataFrame:
    """Return the top session groups, ranked by session count."""
    candidates = filter_top_tiers(
        session_stats(spark, data_dir, as_of), ["sessions"], limit
    )
    return with_global_rank(candidates, sessions.session_sort_order(), limit)


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's overall totals without publishing anything."""
    return payloads.compute_overall_summary(_build_daily_payload(spark, data_dir))


def segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total attempts per account segment without publishing anything."""
    return payloads.compute_segment_totals(_build_daily_payload(spark, data_dir))
