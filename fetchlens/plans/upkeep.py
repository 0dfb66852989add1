"""Maintenance queries that build a stored table from the log and then update it.

Each query writes to ``output``, or to a new directory under ``spark.checkpoint.dir``. An existing
table in ``output`` is reused rather than rebuilt, so an interrupted query can resume.
"""

from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from fetchlens.analytics import identity
from fetchlens.jobs import (
    dashboard,
    erasure,
    export_history,
    ingest,
    outcome_history,
    rate_table,
    session_table,
    thread_table,
)
from fetchlens.jobs.side_by_side import run_concurrently
from fetchlens.operators.joins import compare_versions
from fetchlens.plans.period import FEED_END, LOG_END, RETENTION_START
from fetchlens.report.rates import DAILY_GROUP_KEY
from fetchlens.report.sessions import SESSION_KEY
from fetchlens.report.threads import compact_log
from fetchlens.session import using_bounded_tasks
from fetchlens.sources.readers import (
    read_events,
    read_feed,
    read_rate_exports,
    read_rules,
)
from fetchlens.sources.schemas import EVENT_LOG, BOOLEAN, build_schema
from fetchlens.sources.scratch import new_scratch_path
from fetchlens.sources.store import Table, publish_table

COMPACTED_LOG = Table(
    "compacted_events",
    build_schema(EVENT_LOG, wins_rates=BOOLEAN, wins_sessions=BOOLEAN),
)
PROVIDER_NAMES = Table("provider_names", identity.NAME_HISTORY_SCHEMA)


def _screen_feed(spark: SparkSession, data_dir: str) -> AbstractContextManager:
    return ingest.screened(read_feed(spark, data_dir), read_events(spark, data_dir))


def _init_log_and_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime, output: str | None
) -> tuple[str, str]:
    root = output or new_scratch_path(spark, "dashboard")
    log_root = f"{root}/log"
    dashboard_root = f"{root}/dashboard"
    events = read_events(spark, data_dir)
    rules = read_rules(spark, data_dir)
    run_concurrently(
        spark,
        lambda: ingest.initialize_log(events, log_root),
        lambda: dashboard.initialize_dashboard(events, rules, as_of, dashboard_root),
    )
    return log_root, dashboard_root


def event_feed_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the feed into a stored copy of the log and return each line's validation result."""
    root = output or new_scratch_path(spark, "event-log")
    ingest.initialize_log(read_events(spark, data_dir), root)
    return ingest.ingest_feed(read_feed(spark, data_dir), root)


def thread_status_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the thread status table in daily batches and flag changed rows."""
    root = output or new_scratch_path(spark, "threads")
    before = thread_table.start_threads(read_events(spark, data_dir), root)
    with _screen_feed(spark, data_dir) as feed:
        after = thread_table.upsert_threads(feed.accepted, root)
    return thread_table.mark_changes(before, after, root)


def daily_rates_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute the stored daily rates affected by the feed and flag changed rows."""
    root = output or new_scratch_path(spark, "daily-rates")
    before = rate_table.start_rates(read_events(spark, data_dir), root)
    with _screen_feed(spark, data_dir) as feed:
        after = rate_table.refresh_rates(feed.accepted, root)
    return compare_versions(before, after, DAILY_GROUP_KEY).select(
        *DAILY_GROUP_KEY,
        "new.*",
        col("old.attempts").alias("old_attempts"),
        "change_kind",
    )


def valid_sessions_refresh(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = LOG_END,
    as_of: datetime = FEED_END,
    output: str | None = None,
) -> DataFrame:
    """Recompute the stored sessions affected by the feed and flag changed rows."""
    root = output or new_scratch_path(spark, "sessions")
    before = session_table.start_sessions(read_events(spark, data_dir), built_at, root)
    with _screen_feed(spark, data_dir) as feed:
        after = session_table.refresh_sessions(feed.accepted, as_of, root)
    return (
        compare_versions(before, after, SESSION_KEY)
        .withColumn("latest", coalesce("new", "old"))
        .select(*SESSION_KEY, "latest.*", "change_kind")
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = LOG_END,
    as_of: datetime = FEED_END,
    output: str | None = None,
) -> DataFrame:
    """Publish the dashboard, ingest the feed, republish, and return the new totals per segment."""
    log_root, dashboard_root = _init_log_and_dashboard(
        spark, data_dir, built_at, output
    )
    feed = read_feed(spark, data_dir)
    rules = read_rules(spark, data_dir)
    return dashboard.refresh_dashboard(feed, rules, as_of, log_root, dashboard_root)


def dormant_user_erasure(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = RETENTION_START,
    as_of: datetime = LOG_END,
    output: str | None = None,
) -> DataFrame:
    """Erase inactive users from a stored copy of the log and from the published sessions."""
    log_root, dashboard_root = _init_log_and_dashboard(spark, data_dir, as_of, output)
    return erasure.erase_dormant_users(
        read_rules(spark, data_dir), cutoff, log_root, dashboard_root
    )


def outcome_history_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish daily count history from rate exports and the log, and return its monthly trend."""
    inputs = (
        read(spark, data_dir) for read in (read_events, read_rate_exports, read_rules)
    )
    output = output or new_scratch_path(spark, "outcome-history")
    return outcome_history.monthly_trend(
        outcome_history.build_outcome_history(*inputs, output)
    )


def rate_export_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge rate exports into one history table, with the latest export taking precedence."""
    rate_exports = read_rate_exports(spark, data_dir)
    rules = read_rules(spark, data_dir)
    return export_history.merge_exports(
        rate_exports, rules, output or new_scratch_path(spark, "history")
    )


def event_log_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a compacted log with only the events needed to reproduce both reports."""
    events = read_events(spark, data_dir)
    root = output or new_scratch_path(spark, "compacted-log")
    with using_bounded_tasks(events):
        return publish_table(COMPACTED_LOG, compact_log(events), root)


def provider_name_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the effective-dated history of each provider's display name."""
    name_history = identity.provider_name_history(read_events(spark, data_dir))
    return publish_table(
        PROVIDER_NAMES,
        name_history,
        output or new_scratch_path(spark, "provider-names"),
    )
