"""Tests for streaming output after each micro-batch and exactly-once results across restarts."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fetchlens.jobs.ingest import QUARANTINE_TABLE
from fetchlens.jobs.session_table import read_sessions
from fetchlens.jobs.thread_table import THREADS_TABLE
from fetchlens.report.sessions import valid_sessions
from fetchlens.report.threads import final_threads
from fetchlens.sources.counters import apply_count_deltas
from fetchlens.sources.schemas import (
    EVENT_FEED,
    EVENT_LOG,
    LONG,
    TIMESTAMP_NTZ,
    build_schema,
)
from fetchlens.sources.store import TimePartitioning, Store, Table
from fetchlens.streaming import (
    failure_alerts,
    feed_counts,
    live_report,
    prompt_resolution,
)
from fetchlens.streaming.inbox import TableReplayer, run_available_now, read_file_stream
from fetchlens.streaming.sink import RETAINED_COMMITS, build_store_writer
from tests import samples
from tests.compare import assert_same_rows
from tests.samples import DONE, FAILED, LOGIN, make_event, make_feed_line, make_df


class FileStreamSource:
    def __init__(self, spark, tmp_path, schema=EVENT_LOG):
        self.spark = spark
        self.schema = schema
        self.folder = tmp_path / "inbox"
        self.folder.mkdir()
        self.stream = read_file_stream(spark, str(self.folder), schema)

    def deliver(self, writer, *rows: dict) -> None:
        make_df(self.spark, rows, self.schema).write.mode("append").parquet(
            str(self.folder)
        )
        run_available_now(writer)


def test_replay_delivers_rows_exactly_once_in_order(spark, root):
    rows = samples.make_edge_case_events(seed=6, threads=100)
    batches = []
    replayer = TableReplayer(make_df(spark, rows), "loaded_at")

    def record_batch(_, batch_df) -> None:
        batches.append(sorted(row.loaded_at for row in batch_df.collect()))

    replayer.run(build_store_writer(replayer.stream, root, record_batch))
    assert len(batches) == 3
    assert [loaded_at for batch in batches for loaded_at in batch] == sorted(
        row["loaded_at"] for row in rows
    )


@pytest.mark.parametrize(
    ("crowded_minute", "crowd"), [(60, 40), (60, 900), (0, 900), (30, 900)]
)
def test_replay_with_skewed_timestamps_yields_at_least_three_batches(
    spark, root, crowded_minute, crowd
):
    minutes = [*range(61), *[crowded_minute] * crowd]
    batch_sizes = []
    rows = [
        make_event(0, DONE, datetime(2025, 1, 1) + timedelta(minutes=minute))
        for minute in minutes
    ]
    replayer = TableReplayer(make_df(spark, rows), "loaded_at")
    replayer.run(
        build_store_writer(
            replayer.stream,
            root,
            lambda _, batch_df: batch_sizes.append(batch_df.count()),
        )
    )
    assert len(batch_sizes) >= 3
    assert sum(batch_sizes) == len(rows)


def test_retained_commits_and_data_files_stay_bounded(spark, tmp_path, root):
    source = FileStreamSource(spark, tmp_path)
    counts_table = Table(
        "counts",
        build_schema(created_at=TIMESTAMP_NTZ, n=LONG),
        TimePartitioning("created_at", "day"),
    )

    def update_counts(store: Store, batch_df) -> None:
        apply_count_deltas(
            store, counts_table, batch_df.selectExpr("created_at", "1 AS n"), ["n"]
        )

    writer = build_store_writer(source.stream, root, update_counts)
    source.deliver(
        writer, make_event(0, DONE, "2025-01-01"), make_event(0, DONE, "2025-01-02")
    )
    for event_id in range(8):
        source.deliver(writer, make_event(event_id, DONE, "2025-01-02"))
        assert len(list(Path(root).glob("commits/*.json"))) == RETAINED_COMMITS
        assert len(list(Path(root).glob("counts/*/day=*"))) == 1 + RETAINED_COMMITS
    assert [
        row.n for row in sorted(Store(spark, root).read(counts_table).collect())
    ] == [1, 9]


@pytest.mark.parametrize("after_commit", [False, True])
@pytest.mark.parametrize("table", ["threads", "sessions"])
def test_restart_after_mid_batch_failure_matches_full_recompute(
    spark, tmp_path, root, stop_at_commit, table, after_commit
):
    source = FileStreamSource(spark, tmp_path)
    events = samples.make_edge_case_events(seed=2, threads=150)
    as_of = datetime(2025, 5, 1)
    build_writer, read_result, recompute = {
        "threads": (live_report.maintain_threads, THREADS_TABLE.read, final_threads),
        "sessions": (
            partial(live_report.maintain_sessions, as_of=as_of),
            read_sessions,
            partial(valid_sessions, as_of=as_of),
        ),
    }[table]
    writer = build_writer(source.stream, root)
    source.deliver(writer, *events[:250])
    stop_at_commit(after=after_commit)
    with pytest.raises(StreamingQueryException):
        source.deliver(writer, *events[250:])
    run_available_now(writer)
    assert_same_rows(read_result(Store(spark, root)), recompute(make_df(spark, events)))


def test_alerts_are_emitted_once_after_mid_batch_failure(
    spark, setting, tmp_path, root
):
    setting("spark.sql.shuffle.partitions", 2)
    source = FileStreamSource(spark, tmp_path)
    failures = [make_event(n, FAILED, "2025-01-01 10:30") for n in range(5)]
    writer = failure_alerts.raise_failure_alerts(source.stream, root)
    source.deliver(writer, *failures[:3])
    failing_stream = source.stream.filter("assert_true(event_id <> 4) IS NULL")
    with pytest.raises(StreamingQueryException):
        source.deliver(
            failure_alerts.raise_failure_alerts(failing_stream, root), *failures[2:]
        )
    source.deliver(writer, make_event(10, DONE, "2025-01-03"))
    alerts = sorted(failure_alerts.read_alerts(spark, root).collect())
    assert alerts == [
        ("p1", datetime(2025, 1, 1, hour), 5, 5, 1) for hour in range(5, 11)
    ]


def test_new_checkpoint_does_not_skip_first_batch(spark, tmp_path, root):
    source = FileStreamSource(spark, tmp_path)
    batch_sizes = []
    writer = build_store_writer(
        source.stream, root, lambda _, batch_df: batch_sizes.append(batch_df.count())
    )
    source.deliver(writer, make_event(1, DONE, None))
    source.deliver(
        writer.option("checkpointLocation", f"{root}/other"), make_event(2, DONE, None)
    )
    assert batch_sizes == [1, 2]


@pytest.mark.parametrize("after_commit", [False, True])
def test_updated_attempt_is_retracted_from_old_group_once(
    spark, tmp_path, root, stop_at_commit, after_commit
):
    source = FileStreamSource(spark, tmp_path)
    writer = live_report.maintain_daily_outcomes(source.stream, root)

    def read_counts() -> list[tuple]:
        rows = Store(spark, root).read(live_report.DAILY_OUTCOMES).collect()
        return sorted(
            (row.attempt_date.day, row.attempts, row.successes) for row in rows
        )

    source.deliver(
        writer, make_event(1, FAILED, "2025-01-20"), make_event(2, DONE, "2025-01-02")
    )
    assert read_counts() == [(2, 1, 1), (20, 1, 0)]
    stop_at_commit(after=after_commit)
    with pytest.raises(StreamingQueryException):
        source.deliver(writer, make_event(3, DONE, "2025-01-02", thread_id="thread-1"))
    run_available_now(writer)
    assert read_counts() == [(2, 2, 2)]


def test_feed_lines_are_deduplicated_across_batches_and_restarts(
    spark, tmp_path, root, stop_at_commit
):
    source = FileStreamSource(spark, tmp_path, EVENT_FEED)
    existing_event = make_event(1, DONE, "2025-01-01 10:00")
    writer = feed_counts.build_status_counts_writer(
        source.stream, make_df(spark, [existing_event]), root
    )
    source.deliver(
        writer,
        make_feed_line(1, existing_event),
        make_feed_line(2, make_event(2, DONE, "2025-01-01 10:59")),
    )
    stop_at_commit()
    with pytest.raises(StreamingQueryException):
        source.deliver(
            writer,
            make_feed_line(3, make_event(2, FAILED, "2025-01-01 10:59")),
            make_feed_line(4, make_event(3, DONE, "2025-01-01 10:00")),
            # Synthetic line, deliberately corrupted for this test.
            make_feed_line(5, existing_event) | {"raw_json": "upstream timed out"},
        )
    run_available_now(writer)
    store = Store(spark, root)
    counts = store.read(feed_counts.STATUS_COUNTS).collect()
    assert counts == [(datetime(2025, 1, 1, 10), "p1", DONE, 2)]
    quarantined = store.read(QUARANTINE_TABLE).select("raw_json", "verdict").collect()
    assert quarantined == [("upstream timed out", "malformed")]


def test_alerts_wait_for_events_within_allowed_lateness(spark, setting, tmp_path, root):
    setting("spark.sql.shuffle.partitions", 2)
    source = FileStreamSource(spark, tmp_path)
    writer = failure_alerts.raise_failure_alerts(source.stream, root)
    failures = [make_event(n, FAILED, "2025-01-01 10:59:59.999999") for n in range(4)]
    one_day_later = datetime(2025, 1, 2, 10, 59, 59, 999_999)

    source.deliver(writer, *failures, failures[0], make_event(10, DONE, one_day_later))
    assert failure_alerts.read_alerts(spark, root).isEmpty()
    source.deliver(
        writer,
        failures[0]
        | {"event_id": 4, "account_id": "other", "loaded_at": one_day_later},
        failures[0] | {"event_id": 5, "loaded_at": datetime(2025, 1, 2, 11)},
        make_event(11, DONE, "2025-01-03"),
    )
    alerts = sorted(failure_alerts.read_alerts(spark, root).collect())
    assert alerts == [
        ("p1", datetime(2025, 1, 1, hour), 5, 5, 2) for hour in range(5, 11)
    ]


def test_prompt_resolution_is_written_once_when_final(
    spark, tmp_path, root, stop_at_commit
):
    source = FileStreamSource(spark, tmp_path)
    writer = prompt_resolution.resolve_prompts(source.stream, root)

    def read_resolutions() -> list[tuple]:
        resolutions_df = Store(spark, root).read(prompt_resolution.RESOLUTIONS)
        return sorted(resolutions_df.select("event_id", "resolved_at").collect())

    prompt = make_event(1, LOGIN, "2025-01-01")
    arrival_deadline = datetime(2025, 1, 3)
    source.deliver(
        writer,
        prompt,
        prompt,
        make_event(2, DONE, "2025-01-01"),
        make_event(3, LOGIN, arrival_deadline),
    )
    assert read_resolutions() == []
    stop_at_commit(after=True)
    with pytest.raises(StreamingQueryException):
        resolving_event = make_event(4, DONE, "2025-01-02", loaded_at=arrival_deadline)
        source.deliver(
            writer, resolving_event, make_event(5, DONE, "2025-01-04 00:00:00.000001")
        )
    run_available_now(writer)
    assert read_resolutions() == [(1, datetime(2025, 1, 2))]
    for _ in range(2):
        prompt_resolution.resolve_remaining_prompts(spark, root)
        assert read_resolutions() == [(1, datetime(2025, 1, 2)), (3, None)]
