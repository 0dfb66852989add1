"""Test the jobs' shuffle counts, file rewrites and task sizes as the event log grows."""

import re
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fetchlens import session
from fetchlens.jobs import dashboard, rate_table, session_table, thread_table
from fetchlens.plans import analyses, upkeep
from fetchlens.report.sessions import valid_sessions
from fetchlens.report.threads import final_threads
from fetchlens.sources.counters import apply_count_deltas
from fetchlens.sources.readers import read_events
from fetchlens.sources.schemas import LONG, TIMESTAMP_NTZ, build_schema
from fetchlens.sources.store import TimePartitioning, Store, Table
from tests import samples
from tests.compare import assert_same_rows
from tests.samples import DONE, LOGIN, make_event, make_df

AS_OF = datetime(2025, 5, 1)
HOURLY_EVENTS = [
    make_event(
        hour, DONE if hour % 3 else LOGIN, datetime(2025, 1, 1) + timedelta(hours=hour)
    )
    for hour in range(120)
]


@pytest.fixture
def written_plans(spark, setting, monkeypatch) -> list:
    """Capture the physical plan of every DataFrame written during the test."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    plans = []
    original_writer = type(spark.range(0)).write.fget

    def recording_writer(df):
        plans.append(df._jdf.queryExecution().executedPlan())
        return original_writer(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(recording_writer))
    return plans


def count_column_shuffles(column: str, node, shuffle_depth: int = 0) -> dict[str, int]:
    """Return a column's maximum shuffle count by source: Parquet ("stored") or other ("given")."""
    children, max_shuffles = node.children(), {}
    if children.isEmpty() and f"{column}#" in node.output().toString():
        max_shuffles["stored" if "parquet" in node.nodeName() else "given"] = (
            shuffle_depth
        )
    shuffle_depth += node.nodeName() == "Exchange"
    for index in range(children.size()):
        for source, count in count_column_shuffles(
            column, children.apply(index), shuffle_depth
        ).items():
            max_shuffles[source] = max(count, max_shuffles.get(source, 0))
    return max_shuffles


def test_new_threads_do_not_rewrite_existing_session_files(spark, root):
    def list_data_files() -> set[str]:
        tables = (
            session_table.SESSION_THREADS_TABLE,
            session_table.TIMELINES_TABLE,
            session_table.SESSIONS_TABLE,
        )
        return {
            file
            for table in tables
            for file in table.read(Store(spark, root)).inputFiles()
        }

    session_table.refresh_sessions(make_df(spark, HOURLY_EVENTS[:30]), AS_OF, root)
    files_before = list_data_files()
    sessions_df = session_table.refresh_sessions(
        make_df(spark, HOURLY_EVENTS[30:]), AS_OF, root
    )
    assert files_before < list_data_files()
    assert_same_rows(sessions_df, valid_sessions(make_df(spark, HOURLY_EVENTS), AS_OF))


def test_stored_counts_are_shuffled_once(spark, root, written_plans):
    counts_table = Table(
        "counts",
        build_schema(created_at=TIMESTAMP_NTZ, n=LONG),
        TimePartitioning("created_at", "day"),
    )
    store = Store(spark, root)
    deltas_df = make_df(spark, HOURLY_EVENTS).selectExpr("created_at", "1L AS n")
    for _ in range(2):
        apply_count_deltas(store, counts_table, deltas_df, ["n"])
    assert count_column_shuffles("created_at", written_plans[-1])["stored"] == 1
    assert [row.n for row in store.read(counts_table).collect()] == [2] * len(
        HOURLY_EVENTS
    )


def test_batch_is_shuffled_once_by_thread_and_once_by_bucket(
    spark, root, written_plans
):
    initial_batch = [
        *HOURLY_EVENTS[:100],
        make_event(200, DONE, "2025-01-02", thread_id=None),
    ]
    late_batch = [
        *HOURLY_EVENTS[90:],
        make_event(201, LOGIN, "2025-01-03", thread_id=None),
        make_event(202, DONE, "2025-01-01", thread_id="thread-3"),
    ]
    store = Store(spark, root)
    for batch in (initial_batch, late_batch):
        thread_table.update_threads(store, make_df(spark, batch))
    assert count_column_shuffles("status", written_plans[-1])["given"] == 2
    threads_df = thread_table.THREADS_TABLE.read(store)
    assert_same_rows(
        threads_df, final_threads(make_df(spark, initial_batch + late_batch))
    )
    assert count_column_shuffles(
        "status", threads_df._jdf.queryExecution().executedPlan()
    ) == {"stored": 0}


@pytest.fixture
def twelve_task_log(tmp_path, setting, monkeypatch) -> str:
    setting("spark.sql.shuffle.partitions", 2)
    monkeypatch.setattr(session, "ROWS_PER_TASK", len(HOURLY_EVENTS) // 12)
    return samples.write_tables(tmp_path, attempt_events=HOURLY_EVENTS)


def get_thread_partition_counts(plans: list) -> set[int]:
    plan_text = "".join(plan.toString() for plan in plans)
    return set(
        map(int, re.findall(r"hashpartitioning\(thread_id#[^)]*, (\d+)\)", plan_text))
    )


def test_scan_partitions_increase_only_inside_context_manager(
    spark, setting, twelve_task_log
):
    setting("spark.sql.files.openCostInBytes", 0)
    setting("spark.sql.files.minPartitionNum", 1)
    with session.using_bounded_tasks(read_events(spark, twelve_task_log)):
        assert read_events(spark, twelve_task_log).rdd.getNumPartitions() >= 12
    assert read_events(spark, twelve_task_log).rdd.getNumPartitions() == 1
    assert session.get_shuffle_partitions(spark) == 2


def test_quality_audit_scales_partitions_with_log_size(
    spark, twelve_task_log, written_plans
):
    audit_df = analyses.event_log_quality(spark, twelve_task_log)
    assert [(row.loaded_rows, row.resent) for row in audit_df.collect()] == [
        (24, 0)
    ] * 5
    assert get_thread_partition_counts(written_plans) == {12}


def test_dashboard_refresh_bounds_task_size_and_compresses_log(
    spark, twelve_task_log, root, written_plans
):
    totals_df = upkeep.dashboard_refresh(spark, twelve_task_log, output=root)
    assert totals_df.select("attempts", "sessions").collect() == [(120, 40)]
    assert get_thread_partition_counts(written_plans) == {12}
    footers = [pq.read_metadata(file) for file in Path(root).rglob("*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
    assert list(
        Path(root, "dashboard", dashboard.DAILY_PAYLOAD_TABLE.name).rglob("*.json")
    )


@pytest.mark.parametrize(
    "start",
    [
        partial(session_table.start_sessions, as_of=AS_OF),
        thread_table.start_threads,
        rate_table.start_rates,
    ],
)
def test_initial_table_load_bounds_task_size(
    spark, twelve_task_log, root, written_plans, monkeypatch, start
):
    monkeypatch.setattr(thread_table, "TASKS_PER_BUCKET", 1)
    start(read_events(spark, twelve_task_log), root=root)
    assert Store(spark, root).buckets() == 12
    assert get_thread_partition_counts(written_plans) == {12}


def test_compaction_scales_partitions_with_log_size(
    spark, twelve_task_log, root, written_plans
):
    assert upkeep.event_log_compaction(spark, twelve_task_log, root).count() == len(
        HOURLY_EVENTS
    )
    assert get_thread_partition_counts(written_plans) == {12}
