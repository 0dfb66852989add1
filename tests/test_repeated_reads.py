"""Test how many times the jobs scan their input and their stored tables."""

import re
from collections import Counter
from datetime import datetime

import pytest

from fetchlens import session
from fetchlens.jobs import session_table, thread_table
from fetchlens.plans import upkeep
from fetchlens.plans.sql import load_sql
from fetchlens.report.sessions import valid_sessions
from fetchlens.report.threads import final_threads
from fetchlens.sources.store import Store
from tests import samples
from tests.compare import assert_same_rows, run_sql
from tests.samples import DONE, FAILED, LOGIN, make_event, make_feed_line, make_df

FAILURES = [make_event(event_id, FAILED, "2025-01-01") for event_id in range(20)]
NULL_THREAD_EVENT = make_event(20, None, None, thread_id=None)


def count_scans(df) -> Counter:
    """Count the plan's scans per table or scratch directory, excluding reused exchanges."""
    counts = Counter()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.getClass().getSimpleName() == "FileSourceScanExec":
            path = leaf.relation().location().rootPaths().head().toString()
            counts[re.sub("[-/][0-9a-f]{32}", "", path).rpartition("/")[2]] += 1
    return counts


@pytest.fixture
def scanned(spark, setting, monkeypatch) -> Counter:
    """Accumulate :func:`count_scans` over every write, count and collect during the test."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.shuffle.partitions", 2)
    counts, df_class = Counter(), type(spark.range(0))

    def record_scans(action):
        def wrapper(df):
            counts.update(count_scans(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(record_scans(df_class.write.fget)))
    for name in ("count", "collect"):
        monkeypatch.setattr(df_class, name, record_scans(getattr(df_class, name)))
    return counts


def make_daily_feed(*days: list[dict]) -> list[dict]:
    deliveries = [
        (row, datetime(2025, 4, day))
        for day, rows in enumerate(days, 1)
        for row in rows
    ]
    return [
        make_feed_line(line_no, *delivery)
        for line_no, delivery in enumerate(deliveries)
    ]


def test_upsert_looks_up_stored_threads_once_for_all_days(
    spark, tmp_path, root, scanned
):
    days = [
        [
            make_event(day, DONE, "2025-02-01"),
            make_event(day + 10, LOGIN, "2025-02-01", thread_id="thread-1"),
        ]
        for day in (31, 32, 33)
    ]
    data_dir = samples.write_tables(
        tmp_path, attempt_events=FAILURES, event_feed=make_daily_feed(*days)
    )
    result_df = upkeep.thread_status_upsert(spark, data_dir, root)
    # The event log is scanned to count rows, pick each thread's final event and look up feed IDs.
    assert scanned["attempt_events.parquet"] == 3
    # Stored threads are scanned for the lookup, and counted because half the changes replace a row.
    assert scanned["threads"] == 2
    assert count_scans(result_df)["threads"] == 1
    assert_same_rows(result_df, run_sql(load_sql("thread_status_upsert"), data_dir))


def test_batch_scan_count_does_not_grow_with_previous_batches(spark, root, scanned):
    store = Store(spark, root)
    for row in FAILURES[:4]:
        scanned.clear()
        thread_table.update_threads(store, make_df(spark, [row]))
    assert scanned == {"threads": 1, "threads_changes": 2}


def make_thread_progression(thread_id: str | None) -> list[list[dict]]:
    """Return four daily batches for one thread: a login prompt, a duplicated completion and two lower-ranked events."""
    prompt, completion, failure, null_time_completion = (
        make_event(event_id, status, created_at, thread_id=thread_id)
        for event_id, status, created_at in [
            (31, LOGIN, "2025-02-02"),
            (32, DONE, "2025-02-01"),
            (33, FAILED, "2025-02-03"),
            (34, DONE, None),
        ]
    )
    return [[prompt], [completion, completion], [failure], [null_time_completion]]


@pytest.mark.parametrize(
    ("log", "days"),
    [
        pytest.param(
            [*FAILURES, NULL_THREAD_EVENT] * 2,
            make_thread_progression(None),
            id="null thread and copies",
        ),
        pytest.param(
            FAILURES, make_thread_progression("new")[:3], id="added and displaced"
        ),
        pytest.param(
            FAILURES[:1],
            make_thread_progression("thread-0")[1:3],
            id="folded between days",
        ),
        pytest.param([], make_thread_progression(None)[:2], id="empty log"),
        pytest.param(FAILURES, [], id="empty feed"),
    ],
)
def test_upsert_matches_full_recompute_on_edge_cases(
    spark, setting, tmp_path, root, log, days
):
    setting("spark.sql.shuffle.partitions", 2)
    data_dir = samples.write_tables(
        tmp_path, attempt_events=log, event_feed=make_daily_feed(*days)
    )
    result_df = upkeep.thread_status_upsert(spark, data_dir, root)
    assert_same_rows(result_df, run_sql(load_sql("thread_status_upsert"), data_dir))


def test_large_backlog_uses_one_lookup_per_day(spark, root, scanned, monkeypatch):
    thread_table.start_threads(make_df(spark, FAILURES), root)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1)
    late_events = [
        make_event(31, DONE, None),
        make_event(32, DONE, None),
        make_event(33, DONE, None, loaded_at=None),
    ]
    threads_df = thread_table.upsert_threads(make_df(spark, late_events), root)
    assert (scanned["threads"], scanned["contested"]) == (2, 0)
    assert_same_rows(threads_df, final_threads(make_df(spark, FAILURES + late_events)))


def test_session_batch_reads_old_and_new_rows_in_one_scan(spark, root, scanned):
    events = [
        make_event(1, LOGIN, "2025-01-01 00:00"),
        make_event(2, DONE, "2025-01-01 01:00"),
        make_event(3, LOGIN, "2025-01-01 02:00", thread_id=None),
        make_event(4, DONE, "2025-01-01 05:00"),
        make_event(5, None, "2025-01-01 06:00", account_id=None, provider_name=None),
        make_event(6, FAILED, None),
    ]
    late_events = [
        make_event(7, DONE, "2025-01-01 02:30", thread_id=None),
        make_event(8, None, "2025-01-01 07:00", thread_id="thread-5", user_id="bo"),
        make_event(9, LOGIN, "2025-01-01 10:00", thread_id="thread-6"),
        make_event(10, LOGIN, "2025-01-01 03:00", user_id=None),
        make_event(11, DONE, None),
    ]
    store = Store(spark, root)
    as_of = datetime(2025, 2, 1)
    for batch in (events, late_events * 2):
        session_table.update_sessions(store, make_df(spark, batch), as_of)
    # Thread changes are counted, copied to the timelines, and grouped by connection.
    assert scanned["session_threads_changes"] == 3
    # Timeline changes are counted, scanned for new rows, and scanned for replaced rows.
    assert scanned["connection_timelines_changes"] == 3
    session_table.update_sessions(store, make_df(spark, []), as_of)
    sessions = session_table.read_sessions(store).toArrow()
    assert sessions["fetch_attempts"].to_pylist() == [3]
    assert_same_rows(
        sessions, valid_sessions(make_df(spark, events + late_events), as_of)
    )
