import json
import shutil
from collections import defaultdict
from pathlib import Path

import pytest

from fetchlens import cli
from fetchlens.jobs.erasure import ErasureIncompleteError
from fetchlens.jobs.rate_table import DAILY_RATES_TABLE
from fetchlens.jobs.thread_table import THREADS_TABLE
from fetchlens.plans.sql import load_sql
from fetchlens.sources import store
from fetchlens.sources.readers import read_events
from fetchlens.sources.store import Store
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def run(spark, small_data, root, capsys, monkeypatch):
    def run_command(command: str) -> list[str]:
        # Reset per-run state, since each command runs in its own process outside the tests.
        monkeypatch.setattr(store, "_made_in_this_run", defaultdict(set))
        paths = {
            "data": small_data,
            "events": f"{small_data}/attempt_events.parquet",
            "feed": f"{small_data}/event_feed.parquet",
            "rules": f"{small_data}/segment_rules.parquet",
            "root": root,
        }
        cli.main([arg.format(**paths) for arg in command.split()])
        return capsys.readouterr().out.splitlines()

    return run_command


def test_build_then_refresh(run, small_data):
    run("build --events {events} --rules {rules} --output {root}/site")
    initial_dirs = run("payloads --output {root}/site")
    run("seed --events {events} --log {root}/log")
    run("refresh --feed {feed} --rules {rules} --log {root}/log --output {root}/site")

    daily_dir, _ = run("payloads --output {root}/site")
    lines = [
        line
        for file in Path(daily_dir).glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    expected = run_sql(load_sql("dashboard_refresh"), small_data)[
        "attempts"
    ].to_pylist()
    assert sum(json.loads(line)["a"] for line in lines) == sum(expected)
    assert run("superseded --output {root}/site") == initial_dirs


def test_erase_completes_after_superseded_versions_are_deleted(run):
    run("build --events {events} --rules {rules} --output {root}/site")
    run("seed --events {events} --log {root}/log")
    erase_command = "erase --cutoff 2025-03-25 --rules {rules} --log {root}/log --output {root}/site"
    with pytest.raises(ErasureIncompleteError) as exc_info:
        run(erase_command)
    superseded_dirs = run("superseded --output {root}/log") + run(
        "superseded --output {root}/site"
    )
    assert exc_info.value.folders == superseded_dirs
    for directory in superseded_dirs:
        shutil.rmtree(directory)
    assert "cleared_rows" in "".join(run(erase_command))


def test_backfill(spark, run, root):
    run(
        "backfill --events {events} --output {root} --first 2025-02-03 --last 2025-02-04"
    )
    days = DAILY_RATES_TABLE.period.labels_in(
        Store(spark, root).read(DAILY_RATES_TABLE)
    )
    assert sorted(days) == ["2025-02-03", "2025-02-04"]


def test_stream_processes_all_available_input(spark, run, root, small_data):
    read_events(spark, small_data).write.parquet(f"{root}/inbox")
    run("stream threads --inbox {root}/inbox --output {root}/live")
    expected = run_sql(load_sql("final_thread_status"), small_data)
    assert_same_rows(THREADS_TABLE.read(Store(spark, f"{root}/live")), expected)


def test_named_query_is_listed_and_saved(spark, run, root, small_data):
    assert any(line.startswith("session_stats ") for line in run("queries"))
    run("query session_stats --data {data} --as-of 2025-04-01 --save {root}")
    assert_same_rows(
        spark.read.parquet(root), run_sql(load_sql("session_stats"), small_data)
    )
    with pytest.raises(SystemExit, match="does not depend"):
        run("query thread_paths --data {data} --as-of 2025-04-01")
