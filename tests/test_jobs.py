"""Test job outputs, recovery from interruptions, and idempotent reruns."""

import json
from collections import defaultdict
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from fetchlens.jobs import (
    dashboard,
    erasure,
    export_history,
    ingest,
    outcome_history,
    rate_table,
    retry,
    session_table,
    thread_table,
)
from fetchlens.plans import upkeep
from fetchlens.report.rates import compute_daily_outcome_rates
from fetchlens.report.threads import final_threads
from fetchlens.sources import store as store_module
from fetchlens.sources.readers import MissingColumnsError
from fetchlens.sources.schemas import EVENT_FEED, EXPORTS
from fetchlens.sources.store import Store, publish_table
from tests import samples
from tests.compare import assert_same_rows
from tests.samples import (
    BLOCKED,
    DONE,
    FAILED,
    LOGIN,
    make_event,
    make_feed_line,
    make_df,
)

AS_OF = datetime(2025, 1, 10)
ONE_SESSION = [
    make_event(1, LOGIN, "2025-01-01 00:00"),
    make_event(2, DONE, "2025-01-01 01:00"),
    make_event(3, FAILED, "2025-01-02 01:00"),
]


@pytest.fixture
def rules(spark):
    return samples.make_rules_df(spark)


@pytest.fixture
def waits(monkeypatch) -> list[float]:
    """Record retry backoff delays instead of sleeping."""
    delays = []
    monkeypatch.setattr(retry, "sleep", delays.append)
    return delays


def read_published_lines(spark, root, table) -> list[str]:
    (directory,) = Store(spark, root).folders(table)
    files = sorted(Path(directory).glob("*.json"))
    return [
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    ]


def get_day_partition_dirs(spark, root) -> dict[str, str]:
    partition_dirs = Store(spark, root).folders(rate_table.DAILY_RATES_TABLE)
    return {path.rsplit("=", 1)[1]: path for path in partition_dirs}


def test_payloads_are_compact_ordered_json_with_nulls(spark, setting, rules, root):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    edge_case_event = make_event(
        4, DONE, "2025-01-03", provider_name='É "\\', initiator=None, user_id=None
    )
    dashboard.publish_payloads(
        make_df(spark, [*ONE_SESSION, edge_case_event]), rules, AS_OF, root
    )

    daily_lines = read_published_lines(spark, root, dashboard.DAILY_PAYLOAD_TABLE)
    assert [json.loads(line)["dt"] for line in daily_lines] == [
        "2025-01-03",
        "2025-01-01",
        "2025-01-02",
    ]
    assert daily_lines[0] == (
        '{"aid":"acme","pn":"É \\"\\\\","dt":"2025-01-03","ini":null,'
        '"a":1,"s":1,"l":0,"ca":0,"f":0,"b":0,"seg":"customer_live"}'
    )
    assert read_published_lines(spark, root, dashboard.SESSION_PAYLOAD_TABLE) == [
        '{"uid":"ann","aid":"acme","pn":"Alpha","n":1,"active":true,"avg":216.0,"p50":216.0,'
        '"min":216.0,"max":216.0,"avg_attempts":2.0,"avg_successes":1.0,"seg":"customer_live"}'
    ]


def test_neither_payload_is_published_if_one_fails(spark, rules, root, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("no space left, for the test")

    monkeypatch.setattr(dashboard, "session_stats", raise_disk_full)
    with pytest.raises(OSError, match="no space left"):
        dashboard.publish_payloads(make_df(spark, ONE_SESSION), rules, AS_OF, root)
    assert not Store(spark, root).has(dashboard.DAILY_PAYLOAD_TABLE)


def test_unreadable_log_fails_after_three_attempts(spark, rules, root, tmp_path, waits):
    with pytest.raises(AnalysisException):
        dashboard.build_dashboard(spark, str(tmp_path / "absent"), rules, AS_OF, root)
    assert waits == [10, 20]
    assert Store(spark, root).version == 0


def test_build_succeeds_on_retry_once_log_is_available(
    spark, rules, root, tmp_path, monkeypatch
):
    log_path = str(tmp_path / "log")
    monkeypatch.setattr(
        retry, "sleep", lambda _: make_df(spark, ONE_SESSION).write.parquet(log_path)
    )
    summary_df = dashboard.build_dashboard(spark, log_path, rules, AS_OF, root)
    assert summary_df.filter("scope = 'all'").collect() == [
        ("all", None, 2, 1, 3, 1, 33.3)
    ]


def test_missing_column_fails_without_retry(spark, rules, root, tmp_path, waits):
    log_path = str(tmp_path / "log")
    make_df(spark, ONE_SESSION).drop("status").write.parquet(log_path)
    with pytest.raises(MissingColumnsError):
        dashboard.build_dashboard(spark, log_path, rules, AS_OF, root)
    assert waits == []


def test_refresh_interrupted_before_publish_completes_on_rerun(
    spark, rules, root, stop_at_commit
):
    log_root = f"{root}/log"
    site_root = f"{root}/site"
    log_df = make_df(spark, ONE_SESSION)
    feed_df = make_df(
        spark, [make_feed_line(1, make_event(4, DONE, "2025-01-05"))], EVENT_FEED
    )
    ingest.initialize_log(log_df, log_root)
    dashboard.initialize_dashboard(log_df, rules, AS_OF, site_root)

    def read_payloads() -> list:
        return [
            read_published_lines(spark, site_root, table)
            for table in (
                dashboard.DAILY_PAYLOAD_TABLE,
                dashboard.SESSION_PAYLOAD_TABLE,
            )
        ]

    payloads_before = read_payloads()
    stop_at_commit(2)
    with pytest.raises(InterruptedError):
        dashboard.refresh_dashboard(feed_df, rules, AS_OF, log_root, site_root)
    assert read_payloads() == payloads_before

    totals_df = dashboard.refresh_dashboard(feed_df, rules, AS_OF, log_root, site_root)
    assert totals_df.collect() == [("customer_live", 3, 4, 2, 1, 1, 1)]
    assert Store(spark, log_root).read(ingest.EVENT_LOG_TABLE).count() == 4


@pytest.mark.parametrize(
    "log", [[], [*ONE_SESSION, make_event(5, None, None, thread_id=None)] * 2]
)
def test_refresh_tracks_log_row_count_without_count_action(
    spark, rules, root, monkeypatch, log
):
    new_event = make_event(4, DONE, "2025-01-05")
    feed_df = make_df(
        spark, [make_feed_line(1, new_event), make_feed_line(2, new_event)], EVENT_FEED
    )
    monkeypatch.setattr(
        type(feed_df), "count", lambda _: pytest.fail("the log was counted")
    )
    ingest.initialize_log(make_df(spark, log), f"{root}/log")
    totals_df = dashboard.refresh_dashboard(
        feed_df, rules, AS_OF, f"{root}/log", f"{root}/site"
    )
    assert totals_df.first().attempts == (4 if log else 1)
    assert ingest.get_log_row_count(Store(spark, f"{root}/log")) == len(log) + 1


def test_ingest_computes_missing_log_row_count(spark, root):
    publish_table(ingest.EVENT_LOG_TABLE, make_df(spark, ONE_SESSION), root)
    ingest.ingest_feed(make_df(spark, [], EVENT_FEED), root)
    assert Store(spark, root).notes == {"log_rows": len(ONE_SESSION)}


def test_refresh_raises_if_event_log_is_missing(spark, rules, root):
    with pytest.raises(ValueError, match="no event log"):
        dashboard.refresh_dashboard(
            make_df(spark, [], EVENT_FEED), rules, AS_OF, root, root
        )


def test_ingest_loads_and_quarantines_exactly_once(spark, root, stop_at_commit):
    new_event = make_event(4, DONE, "2025-01-05 01:02:03.000004")
    later_received_at = datetime(2025, 4, 2)
    # Lines 1, 4 and 5 are deliberately corrupted for the test.
    lines = [
        make_feed_line(1, new_event) | {"raw_json": '{"createdAt":"Invalid Date"}'},
        make_feed_line(2, new_event | {"status": BLOCKED}, later_received_at),
        make_feed_line(3, new_event),
        make_feed_line(4, new_event) | {"event_id": None},
        make_feed_line(5, new_event) | {"event_id": None, "raw_json": "{"},
        make_feed_line(6, ONE_SESSION[0]),
    ]
    feed_df = make_df(spark, lines, EVENT_FEED)
    ingest.initialize_log(make_df(spark, ONE_SESSION), root)

    def ingest_and_get_verdicts() -> list[str]:
        return [
            row.verdict for row in sorted(ingest.ingest_feed(feed_df, root).collect())
        ]

    stop_at_commit()
    with pytest.raises(InterruptedError):
        ingest_and_get_verdicts()
    assert ingest_and_get_verdicts() == [
        "bad_time",
        "duplicate",
        "accepted",
        "no_id",
        "malformed",
        "duplicate",
    ]
    assert "accepted" not in ingest_and_get_verdicts()

    store = Store(spark, root)
    loaded_event = new_event | {"loaded_at": lines[2]["received_at"]}
    assert_same_rows(
        store.read(ingest.EVENT_LOG_TABLE), make_df(spark, [*ONE_SESSION, loaded_event])
    )
    quarantined = (
        store.read(ingest.QUARANTINE_TABLE).select("line_id", "raw_json").collect()
    )
    assert sorted(quarantined) == [
        (line_id, lines[line_id - 1]["raw_json"]) for line_id in (1, 4, 5)
    ]


def test_interrupted_upsert_resumes_and_matches_full_recompute(
    spark, root, stop_at_commit
):
    rows = samples.make_edge_case_events(seed=4, threads=150)
    late_events = [
        row | {"loaded_at": datetime(2025, 5, 1 + n % 2)}
        for n, row in enumerate(rows[200:])
    ]
    thread_table.start_threads(make_df(spark, rows[:200]), root)
    stop_at_commit(2)
    with pytest.raises(InterruptedError):
        thread_table.upsert_threads(make_df(spark, late_events), root)
    resumed_df = thread_table.upsert_threads(make_df(spark, late_events), root)
    assert_same_rows(resumed_df, final_threads(make_df(spark, rows)))


def test_refresh_rewrites_only_partitions_with_changed_final_events(
    spark, root, stop_at_commit
):
    late_events = [
        make_event(4, DONE, "2025-01-04", thread_id="thread-3"),
        make_event(5, FAILED, "2025-01-01 05:00", thread_id="thread-2"),
    ]
    rate_table.start_rates(make_df(spark, ONE_SESSION), root)
    dirs_before = get_day_partition_dirs(spark, root)
    stop_at_commit()
    with pytest.raises(InterruptedError):
        rate_table.refresh_rates(make_df(spark, late_events), root)
    assert get_day_partition_dirs(spark, root) == dirs_before

    refreshed_df = rate_table.refresh_rates(make_df(spark, late_events), root)
    assert_same_rows(
        refreshed_df,
        compute_daily_outcome_rates(make_df(spark, ONE_SESSION + late_events)),
    )
    dirs_after = get_day_partition_dirs(spark, root)
    assert list(dirs_after) == ["2025-01-01", "2025-01-04"]
    assert dirs_after["2025-01-01"] == dirs_before["2025-01-01"]

    rate_table.refresh_rates(make_df(spark, late_events), root)
    assert get_day_partition_dirs(spark, root) == dirs_after


def test_backfill_overwrites_date_range_and_deduplicates_across_full_log(spark, root):
    stale_events = [
        make_event(day, FAILED, f"2025-01-0{day}") for day in range(1, 6)
    ] + [make_event(6, DONE, None)]
    new_events = [
        make_event(7, DONE, "2024-12-30", thread_id="thread-2"),
        make_event(8, BLOCKED, "2025-01-09", thread_id="thread-3"),
        make_event(9, DONE, "2025-01-04 23:59:59.999999"),
        make_event(10, DONE, "2025-01-05"),
    ]
    publish_table(
        rate_table.DAILY_RATES_TABLE,
        compute_daily_outcome_rates(make_df(spark, stale_events)),
        root,
    )
    dirs_before = get_day_partition_dirs(spark, root)
    log_df = make_df(spark, stale_events + new_events)
    for _ in range(2):
        rates_df = rate_table.backfill_rates(
            log_df, root, date(2025, 1, 2), date(2025, 1, 4)
        )
        attempts_by_day = {
            day and day.day: n
            for day, n in rates_df["attempt_date", "attempts"].collect()
        }
        assert attempts_by_day == {1: 1, 4: 2, 5: 1, None: 1}
    unchanged_days = {
        day
        for day, _ in dirs_before.items() & get_day_partition_dirs(spark, root).items()
    }
    assert unchanged_days == {"2025-01-01", "2025-01-05", "undated"}


def test_refresh_preserves_backfilled_data(spark, root):
    missed_event = make_event(4, DONE, "2025-01-02")
    new_event = make_event(5, DONE, "2025-01-02")
    day = date(2025, 1, 2)
    rate_table.start_rates(make_df(spark, ONE_SESSION), root)
    rate_table.backfill_rates(
        make_df(spark, [*ONE_SESSION, missed_event]), root, day, day
    )
    refreshed_df = rate_table.refresh_rates(make_df(spark, [new_event]), root)
    assert_same_rows(
        refreshed_df,
        compute_daily_outcome_rates(
            make_df(spark, [*ONE_SESSION, missed_event, new_event])
        ),
    )


def test_refresh_recomputes_original_partition_after_backfill_moves_thread(spark, root):
    failure = make_event(1, FAILED, "2025-01-01")
    day = date(2025, 1, 3)
    completion = make_event(2, DONE, "2025-01-03", thread_id="thread-1")
    log_df = make_df(spark, [failure, completion])
    rate_table.start_rates(make_df(spark, [failure]), root)
    dirs_before = get_day_partition_dirs(spark, root)
    rate_table.backfill_rates(log_df, root, day, day)
    assert (
        get_day_partition_dirs(spark, root)["2025-01-01"] == dirs_before["2025-01-01"]
    )
    refreshed_df = rate_table.refresh_rates(make_df(spark, [completion]), root)
    assert_same_rows(refreshed_df, compute_daily_outcome_rates(log_df))


@pytest.mark.parametrize(
    "query",
    [
        upkeep.thread_status_upsert,
        upkeep.daily_rates_refresh,
        upkeep.valid_sessions_refresh,
    ],
)
def test_query_resumes_from_existing_output_table(spark, tmp_path, root, query):
    def run_query(*feed_lines: dict):
        data_dir = samples.write_tables(
            tmp_path, attempt_events=ONE_SESSION, event_feed=feed_lines
        )
        return query(spark, data_dir, output=root).toArrow()

    merged = run_query(make_feed_line(1, make_event(4, LOGIN, "2025-01-05")))
    assert_same_rows(run_query(), merged)


def test_late_events_merge_split_and_move_stored_sessions(spark, root, stop_at_commit):
    log = [
        make_event(1, LOGIN, "2025-01-01 00:00"),
        make_event(2, DONE, "2025-01-01 01:00"),
        make_event(3, LOGIN, "2025-01-01 02:00"),
        make_event(4, DONE, "2025-01-01 05:00"),
        make_event(5, LOGIN, "2025-01-01 10:00"),
    ]

    def collect_hours(sessions_df) -> list[float]:
        return [row.session_hours for row in sorted(sessions_df.collect())]

    def refresh_and_get_hours(late_event: dict) -> list[float]:
        return collect_hours(
            session_table.refresh_sessions(make_df(spark, [late_event]), AS_OF, root)
        )

    assert collect_hours(
        session_table.start_sessions(make_df(spark, log), AS_OF, root)
    ) == [2.0, 8.0]
    completion = make_event(6, DONE, "2025-01-01 02:30", thread_id="thread-3")
    stop_at_commit(after=True)
    with pytest.raises(InterruptedError):
        refresh_and_get_hours(completion)
    assert refresh_and_get_hours(completion) == [10.0]
    assert refresh_and_get_hours(make_event(7, LOGIN, "2025-01-01 04:00")) == [4.0, 6.0]
    assert refresh_and_get_hours(
        make_event(8, DONE, "2025-01-01 06:00", thread_id="thread-4", user_id="bo")
    ) == [4.0]


def test_short_session_becomes_valid_when_only_as_of_advances(spark, root):
    statuses = [LOGIN, DONE, DONE]
    log = [
        make_event(n, status, f"2025-01-09 23:59:0{n}")
        for n, status in enumerate(statuses)
    ]
    assert session_table.start_sessions(make_df(spark, log), AS_OF, root).isEmpty()
    sessions_df = session_table.refresh_sessions(
        make_df(spark, []), datetime(2025, 1, 11), root
    )
    assert sessions_df.select("is_active", "session_hours").collect() == [(True, 24.0)]


def test_export_merge_is_order_independent_and_idempotent(
    spark, rules, root, stop_at_commit
):
    def make_rate_objects(*attempts: str) -> list[dict]:
        return [samples.rate_object(ATTEMPTS=count) for count in attempts]

    exports = [
        samples.make_export(1, make_rate_objects("10", "11"), month=12),
        samples.make_export(2, make_rate_objects("99", "n/a"), month=12),
        samples.make_export(3, make_rate_objects("30"), month=11),
        samples.make_export(
            4, [*make_rate_objects("40"), samples.rate_object(initiator=None)], month=10
        ),
    ]
    export_history.merge_exports(make_df(spark, exports[:2], EXPORTS), rules, root)
    stop_at_commit(2)
    with pytest.raises(InterruptedError):
        export_history.merge_exports(make_df(spark, exports, EXPORTS), rules, root)
    history_df = export_history.merge_exports(
        make_df(spark, exports, EXPORTS), rules, root
    )
    actual = sorted(history_df.select("export_id", "ini", "a", "versions").collect())
    assert actual == [(1, "x", 11, 3), (4, None, 20, 1)]


def test_outcome_history_prefers_log_and_records_rejected_exports(
    spark, rules, root, stop_at_commit
):
    # Synthetic dates and responses, deliberately corrupted for this test.
    dates = ["2025-01-02", "2024-02-29", None, "2025-02-29", "2024-2-3"]
    rate_objects = [
        samples.rate_object(attempt_date=attempt_date) for attempt_date in dates
    ]
    rate_objects[0] |= {
        "account_id": "acme",
        "provider_name": "Alpha",
        "initiator": "user",
    }
    exports_df = make_df(
        spark,
        [samples.make_export(1, rate_objects), samples.make_export(2, "Error")],
        EXPORTS,
    )
    for _ in range(2):
        outcome_history.build_outcome_history(
            make_df(spark, ONE_SESSION), exports_df, rules, root
        )
    assert len(list(Path(root, "outcome_history").iterdir())) == 1
    stop_at_commit()
    with pytest.raises(InterruptedError):
        outcome_history.build_outcome_history(
            make_df(spark, []), exports_df, rules, root
        )

    store = Store(spark, root)
    history_df = store.read(outcome_history.OUTCOME_HISTORY_TABLE).orderBy("dt")[
        "dt", "a", "origin"
    ]
    assert history_df.collect() == [
        (None, 20, "export"),
        (date(2024, 2, 29), 20, "export"),
        (date(2025, 1, 1), 2, "log"),
        (date(2025, 1, 2), 1, "log"),
    ]
    assert {
        row.dt for row in store.read(outcome_history.REJECTED_ROWS_TABLE).collect()
    } == set(dates[3:])
    assert [
        row.export_id
        for row in store.read(export_history.REJECTED_EXPORTS_TABLE).collect()
    ] == [2]


@pytest.fixture
def erase(spark, rules, root):
    """Write a log and payloads in which only "ann" is dormant, and return an erasure callable."""
    cutoff = datetime(2025, 1, 5)
    log_df = make_df(
        spark, [*ONE_SESSION, ONE_SESSION[0], make_event(4, DONE, cutoff, user_id="bo")]
    )
    ingest.initialize_log(log_df, f"{root}/log")
    dashboard.initialize_dashboard(log_df, rules, AS_OF, f"{root}/site")
    return lambda: erasure.erase_dormant_users(
        rules, cutoff, f"{root}/log", f"{root}/site"
    )


@pytest.mark.parametrize("stopped_at", [1, 2, 3])
def test_interrupted_erasure_resumes_and_removes_user_id_from_all_files(
    spark, root, erase, stop_at_commit, stopped_at
):
    daily_lines = read_published_lines(
        spark, f"{root}/site", dashboard.DAILY_PAYLOAD_TABLE
    )
    stop_at_commit(stopped_at)
    with pytest.raises(InterruptedError):
        erase()
    assert erase().collect() == [("acme", 4, 1, 1, 1, 0)]
    contents = [file.read_text() for file in Path(root).rglob("*.json")]
    contents += [
        repr(pq.read_table(file).to_pylist()) for file in Path(root).rglob("*.parquet")
    ]
    assert not any("ann" in content for content in contents)
    assert (
        read_published_lines(spark, f"{root}/site", dashboard.DAILY_PAYLOAD_TABLE)
        == daily_lines
    )

    log_dirs = Store(spark, f"{root}/log").folders(ingest.EVENT_LOG_TABLE)
    assert erase().collect() == [("acme", 0, 0, 1, 0, 0)]
    assert Store(spark, f"{root}/log").folders(ingest.EVENT_LOG_TABLE) == log_dirs


def test_erasure_reports_superseded_versions_from_other_runs(
    spark, root, erase, monkeypatch
):
    superseded_dirs = Store(spark, f"{root}/log").folders(ingest.EVENT_LOG_TABLE)
    superseded_dirs += Store(spark, f"{root}/site").folders(
        dashboard.SESSION_PAYLOAD_TABLE
    )
    monkeypatch.setattr(store_module, "_made_in_this_run", defaultdict(set))
    with pytest.raises(erasure.ErasureIncompleteError) as exc_info:
        erase()
    assert exc_info.value.folders == superseded_dirs
    assert (
        read_published_lines(spark, f"{root}/site", dashboard.SESSION_PAYLOAD_TABLE)
        == []
    )
