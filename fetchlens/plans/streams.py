"""Queries that replay a table through a streaming job and return the job's final output.

The job restarts from its checkpoint for each input batch, as a scheduled stream would. Each
query uses a new directory under ``spark.checkpoint.dir``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fetchlens.jobs.session_table import read_sessions
from fetchlens.jobs.thread_table import THREADS_TABLE
from fetchlens.plans.period import LOG_END
from fetchlens.sources.readers import read_events, read_feed, read_rules
from fetchlens.sources.scratch import new_scratch_path
from fetchlens.sources.store import Store
from fetchlens.streaming import (
    failure_alerts,
    feed_counts,
    live_report,
    prompt_resolution,
)
from fetchlens.streaming.inbox import TableReplayer, run_available_now

_UNMONITORED_COLUMNS = ("thread_id", "provider_name", "initiator")


def _replay_log(
    spark: SparkSession, data_dir: str, without: Sequence[str] = ()
) -> TableReplayer:
    return TableReplayer(read_events(spark, data_dir).drop(*without), "loaded_at")


def stream_feed_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed into deduplicated hourly event counts per provider and status."""
    root = new_scratch_path(spark, "status-counts")
    replayer = TableReplayer(read_feed(spark, data_dir), "received_at")
    events = read_events(spark, data_dir)
    replayer.run(feed_counts.build_status_counts_writer(replayer.stream, events, root))
    return Store(spark, root).read(feed_counts.STATUS_COUNTS)


def stream_thread_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a table of each thread's final status."""
    root = new_scratch_path(spark, "live-threads")
    replayer = _replay_log(spark, data_dir)
    replayer.run(live_report.maintain_threads(replayer.stream, root))
    return THREADS_TABLE.read(Store(spark, root))


def stream_daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into daily outcome counts, updated as each attempt's final status changes."""
    root = new_scratch_path(spark, "live-outcomes")
    replayer = _replay_log(spark, data_dir)
    replayer.run(live_report.maintain_daily_outcomes(replayer.stream, root))
    return live_report.read_daily_outcomes(
        Store(spark, root), read_rules(spark, data_dir)
    )


def stream_valid_sessions(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Stream the log into login sessions, splitting and merging them as late events arrive."""
    root = new_scratch_path(spark, "live-sessions")
    replayer = _replay_log(spark, data_dir)
    replayer.run(live_report.maintain_sessions(replayer.stream, root, as_of))
    return read_sessions(Store(spark, root))


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into alerts for six-hour windows with a high provider failure rate."""
    root = new_scratch_path(spark, "failure-alerts")
    replayer = _replay_log(spark, data_dir, without=_UNMONITORED_COLUMNS)
    job = failure_alerts.raise_failure_alerts(replayer.stream, root)
    replayer.run(job)
    failure_alerts.send_heartbeat(spark, root, failure_alerts.END_OF_LOG)
    run_available_now(job)
    return failure_alerts.read_alerts(spark, root)


def stream_prompt_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and match each login prompt to its next success within a day, if any."""
    root = new_scratch_path(spark, "prompt-resolution")
    replayer = _replay_log(spark, data_dir, without=_UNMONITORED_COLUMNS)
    replayer.run(prompt_resolution.resolve_prompts(replayer.stream, root))
    return prompt_resolution.resolve_remaining_prompts(spark, root)
