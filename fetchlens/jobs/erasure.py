"""Enforce a retention period by erasing the ids of long-inactive users.

The event log and the erasure report are updated in one commit, and the session payload in a second.
If a run fails between the two, rerun it to finish. The daily payload does not depend on users and
is left unchanged. Quarantined lines cannot be parsed, so they need their own retention policy.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from fetchlens.functions.numbers import sum_columns
from fetchlens.functions.times import timestamp_literal
from fetchlens.jobs.dashboard import SESSION_PAYLOAD_TABLE
from fetchlens.jobs.ingest import EVENT_LOG_TABLE, VERDICTS_TABLE
from fetchlens.report.payloads import build_session_payload
from fetchlens.report.sessions import session_stats, valid_sessions
from fetchlens.report.threads import all_not_null
from fetchlens.sources.schemas import LONG, STRING, build_schema
from fetchlens.sources.scratch import materialized
from fetchlens.sources.store import Store, Table

LAST_ERASURE_TABLE = Table(
    "last_erasure",
    build_schema(
        account_id=STRING, cleared_rows=LONG, erased_users=LONG, sessions_before=LONG
    ),
)
_UNFINISHED = "unfinished_erasure"
_CLEARED_LOG = "cleared_log"
# Salt the dormant-user join to spread each user's rows over up to this many tasks.
_SALT_BUCKETS = 256


class ErasureIncompleteError(RuntimeError):
    """Raised when the current tables are clean but superseded ``folders`` from other runs remain."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"remove these folders, which may hold erased ids: {' '.join(folders)}"
        )
        self.folders = folders


def erase_dormant_users(
    rules: DataFrame, cutoff: datetime, log_root: str, site_root: str
) -> DataFrame:
    """Null out every ``user_id`` with no row loaded since ``cutoff``, and republish the sessions.

    Returns ``cleared_rows``, ``erased_users`` and ``users_left`` per account, along with the
    payload's session counts before and after the erasure.

    Raises:
        ErasureIncompleteError: Superseded folders remain, because the library only deletes what
            this run wrote. Delete the folders listed in the error and rerun.
    """
    log_store = Store(rules.sparkSession, log_root)
    site_store = Store(rules.sparkSession, site_root)
    if not (log_store.has(EVENT_LOG_TABLE) and site_store.has(SESSION_PAYLOAD_TABLE)):
        raise ValueError(
            f"{log_root} must hold an event log, and {site_root} its payloads"
        )
    if log_store.notes.get(_UNFINISHED) != cutoff.isoformat():
        _erase_users_from_log(log_store, site_store.read(SESSION_PAYLOAD_TABLE), cutoff)
        log_store.notes[_UNFINISHED] = cutoff.isoformat()
        log_store.commit()
    if site_store.notes.get(_CLEARED_LOG) != log_store.folders(EVENT_LOG_TABLE):
        sessions = valid_sessions(
            log_store.read(EVENT_LOG_TABLE),
            datetime.fromisoformat(site_store.notes["as_of"]),
        )
        site_store.replace(
            SESSION_PAYLOAD_TABLE, build_session_payload(session_stats(sessions), rules)
        )
        site_store.notes[_CLEARED_LOG] = log_store.folders(EVENT_LOG_TABLE)
        site_store.commit()

    log_store.expire()
    site_store.expire()
    if stale_folders := log_store.superseded_folders(
        EVENT_LOG_TABLE, VERDICTS_TABLE
    ) + site_store.superseded_folders(SESSION_PAYLOAD_TABLE):
        raise ErasureIncompleteError(stale_folders)
    del log_store.notes[_UNFINISHED]
    log_store.commit()

    user_counts = (
        log_store.read(EVENT_LOG_TABLE)
        .groupBy("account_id")
        .agg(count_distinct("user_id").alias("users_left"))
    )
    session_counts = _select_session_counts(
        site_store.read(SESSION_PAYLOAD_TABLE), "sessions_after"
    )
    metric_columns = (
        "cleared_rows",
        "erased_users",
        "users_left",
        "sessions_before",
        "sessions_after",
    )
    return _sum_by_account(
        log_store.read(LAST_ERASURE_TABLE), user_counts, session_counts
    ).select("account_id", *metric_columns)


def _erase_users_from_log(store: Store, payload: DataFrame, cutoff: datetime) -> None:
    salt = pmod(xxhash64("event_id"), lit(_SALT_BUCKETS))
    events = store.read(EVENT_LOG_TABLE)
    inactive_users = (
        events.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(F.max("loaded_at").alias("last_loaded"), collect_set(salt).alias("salts"))
        .filter(col("last_loaded") < timestamp_literal(cutoff))
        .select(
            "user_id", explode("salts").alias("salt"), lit(True).alias("is_dormant")
        )
    )
    with materialized(inactive_users) as dormant_users:

        def read_with_dormant_flag(table: Table) -> DataFrame:
            salted_df = store.read(table).withColumn("salt", salt)
            return salted_df.join(dormant_users, ["user_id", "salt"], "left")

        by_account = (
            read_with_dormant_flag(EVENT_LOG_TABLE)
            .filter("is_dormant")
            .groupBy("account_id")
        )
        erasure_counts = by_account.agg(
            count("*").alias("cleared_rows"),
            count_distinct("user_id").alias("erased_users"),
        )
        store.replace(
            LAST_ERASURE_TABLE,
            _sum_by_account(
                erasure_counts, _select_session_counts(payload, "sessions_before")
            ),
        )
        if not dormant_users.isEmpty():
            retained_user_id = when(isnull("is_dormant"), col("user_id"))
            for table in filter(store.has, (EVENT_LOG_TABLE, VERDICTS_TABLE)):
                store.replace(
                    table,
                    read_with_dormant_flag(table).withColumn(
                        "user_id", retained_user_id
                    ),
                )


def _select_session_counts(payload: DataFrame, count_column: str) -> DataFrame:
    return payload.select(col("aid").alias("account_id"), col("n").alias(count_column))


def _sum_by_account(metrics_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    for other_df in other_dfs:
        metrics_df = metrics_df.unionByName(other_df, allowMissingColumns=True)
    return metrics_df.groupBy("account_id").agg(*sum_columns(*metrics_df.columns[1:]))
