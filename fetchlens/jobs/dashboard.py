"""Publish the dashboard's two payloads as JSON Lines.

Reading a payload's files in filename order yields its rows in the dashboard's sort order.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fetchlens.jobs.ingest import EVENT_LOG_TABLE, ingest_feed, get_log_row_count
from fetchlens.jobs.retry import RetryPolicy
from fetchlens.jobs.side_by_side import run_concurrently
from fetchlens.report import payloads
from fetchlens.report.rates import compute_outcome_rates
from fetchlens.report.sessions import session_stats, build_sessions
from fetchlens.report.threads import get_rate_and_session_winners
from fetchlens.session import using_bounded_tasks
from fetchlens.sources.readers import read_table
from fetchlens.sources.schemas import EVENT
from fetchlens.sources.scratch import materialized
from fetchlens.sources.store import Store, Table

DAILY_PAYLOAD_TABLE = Table(
    "daily_payload", payloads.DAILY_PAYLOAD_SCHEMA, file_format="json"
)
SESSION_PAYLOAD_TABLE = Table(
    "session_payload", payloads.SESSION_PAYLOAD_SCHEMA, file_format="json"
)
DEFAULT_RETRY_POLICY = RetryPolicy()
# Sorting by these columns improves compression of the materialized winners and of later shuffles.
_LOW_CARDINALITY_COLUMNS = ("provider_id", "provider_name", "account_id", "user_id")


def publish_payloads(
    events: DataFrame,
    rules: DataFrame,
    as_of: datetime,
    output: str,
    size: int | None = None,
) -> Store:
    """Replace both payloads in one atomic commit, so that readers never see a mix of two runs.

    The log is read and shuffled once, so both payloads reflect the same snapshot. Pass the log's
    row count as ``size``, if known, to skip the count used to size tasks.
    """
    store = Store(events.sparkSession, output)
    sorted_winners = get_rate_and_session_winners(events).sortWithinPartitions(
        *_LOW_CARDINALITY_COLUMNS, "created_at"
    )
    with using_bounded_tasks(events, size), materialized(sorted_winners) as winners:

        def write_daily_payload() -> None:
            rates = compute_outcome_rates(winners.filter("wins_rates"))
            store.replace(
                DAILY_PAYLOAD_TABLE, payloads.build_daily_payload(rates, rules)
            )

        def write_session_payload() -> None:
            stats = session_stats(
                build_sessions(winners.filter("wins_sessions"), as_of)
            )
            store.replace(
                SESSION_PAYLOAD_TABLE, payloads.build_session_payload(stats, rules)
            )

        run_concurrently(store.spark, write_daily_payload, write_session_payload)
    store.notes["as_of"] = as_of.isoformat()
    store.commit()
    store.expire()
    return store


def initialize_dashboard(
    events: DataFrame, rules: DataFrame, as_of: datetime, output: str
) -> None:
    """Publish the initial payloads. Existing payloads may be newer, so they are not overwritten."""
    if not Store(events.sparkSession, output).has(DAILY_PAYLOAD_TABLE):
        publish_payloads(events, rules, as_of, output)


def build_dashboard(
    spark: SparkSession,
    source: str,
    rules: DataFrame,
    as_of: datetime,
    output: str,
    retry: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> DataFrame:
    """Publish both payloads for the event log at ``source`` and return a run summary.

    Read and write failures are retried. A missing column in the log fails immediately, without
    retrying.
    """
    store = retry.run(
        lambda: publish_payloads(read_table(spark, source, EVENT), rules, as_of, output)
    )
    return payloads.build_run_summary(
        store.read(DAILY_PAYLOAD_TABLE), store.read(SESSION_PAYLOAD_TABLE)
    )


def refresh_dashboard(
    feed: DataFrame, rules: DataFrame, as_of: datetime, log_root: str, output: str
) -> DataFrame:
    """Ingest the feed into the stored log, republish the payloads and return totals per segment.

    If a run is interrupted between ingesting and publishing, rerun it: ingestion is idempotent,
    so it adds no rows and publishing proceeds.
    """
    if not Store(feed.sparkSession, log_root).has(EVENT_LOG_TABLE):
        raise ValueError(
            f"{log_root} holds no event log; the feed alone would replace all history"
        )
    ingest_feed(feed, log_root)
    log_store = Store(feed.sparkSession, log_root)
    store = publish_payloads(
        log_store.read(EVENT_LOG_TABLE),
        rules,
        as_of,
        output,
        get_log_row_count(log_store),
    )
    return payloads.compute_payload_totals_by_segment(
        store.read(DAILY_PAYLOAD_TABLE), store.read(SESSION_PAYLOAD_TABLE)
    )
