"""Test the physical plan properties that keep the main queries efficient on a large event log."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from fetchlens.functions.json_text import parse_object_array
from fetchlens.jobs.session_table import refresh_sessions
from fetchlens.models.completion_odds import count_status_transitions
from fetchlens.operators.slicing import HOT_KEY_ROWS_SETTING
from fetchlens.plans import analyses, report
from fetchlens.sources import keyed_table
from fetchlens.sources.feed import select_new_events, parse_lines
from fetchlens.sources.readers import read_events, read_rate_exports
from fetchlens.sources.schemas import EVENT_FEED
from tests import samples


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (report.session_payload_from_json, 0),
        (report.daily_payload_from_json, 0),
        (report.final_thread_status, 1),
        (report.account_segments, 1),
        (report.daily_outcome_rates, 2),
        (analyses.hidden_obstacles, 2),
        (report.valid_sessions, 2),
        (analyses.failure_streaks, 2),
        (analyses.connection_health, 2),
        (report.session_stats, 3),
    ],
)
def test_plan_has_single_scan_and_no_joins_or_python_udfs(
    spark, small_data, plan_of, query, shuffles
):
    operators = parse_plan_operators(plan_of(query(spark, small_data)))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)
    assert not [
        name for name in operators if re.search("Join|Cartesian|Python|Pandas", name)
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data, plan_of):
    plan = plan_of(report.valid_sessions(spark, small_data))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(provider_id)]" in plan
    assert not re.search("ReadSchema: .*(initiator|loaded_at)", plan)


def test_threads_are_partially_aggregated_before_shuffle(spark, small_data, plan_of):
    operators = parse_plan_operators(
        plan_of(report.final_thread_status(spark, small_data))
    )
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_unskewed_threads_are_shuffled_and_sorted_once(spark, small_data, plan_of):
    operators = parse_plan_operators(
        plan_of(count_status_transitions(read_events(spark, small_data)))
    )
    before_aggregate = operators[: operators.index("HashAggregate")]
    assert (before_aggregate.count("Exchange"), before_aggregate.count("Sort")) == (
        1,
        1,
    )


@pytest.mark.parametrize(
    "query", [report.daily_payload_from_json, report.session_payload_from_json]
)
def test_each_response_is_parsed_once(spark, small_data, plan_of, query):
    parsed_df = read_rate_exports(spark, small_data).select(
        parse_object_array(col("raw_json"))
    )
    calls_per_parse = plan_of(parsed_df.toDF("items")).count("from_json(")
    assert plan_of(query(spark, small_data)).count("from_json(") == calls_per_parse


def test_hot_connection_key_adds_one_shuffle(spark, setting, awkward_data, plan_of):
    setting(HOT_KEY_ROWS_SETTING, 50)
    assert (
        parse_plan_operators(plan_of(report.session_stats(spark, awkward_data))).count(
            "Exchange"
        )
        == 4
    )


def test_batch_join_does_not_shuffle_stored_rows(spark, setting, root, monkeypatch):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(keyed_table, "FOLD_AT_SHARE", 100)
    events = samples.make_edge_case_events(seed=3, threads=200)
    as_of = datetime(2025, 5, 1)
    for batch in (events[:300], events[300:350]):
        refresh_sessions(samples.make_df(spark, batch), as_of, root)
    scan_consumers = []
    original_write = type(spark.range(0)).write.fget

    def record_scan_consumers(node, consumer: str) -> None:
        name, children = node.nodeName(), node.children()
        if name.startswith("Scan") and "lookup_hash" in node.output().toString():
            scan_consumers.append(consumer)
        for index in range(children.size()):
            is_consumer = re.search("Exchange|Join|Sort", name)
            record_scan_consumers(
                children.apply(index), name if is_consumer else consumer
            )

    def spy_write(df):
        record_scan_consumers(df._jdf.queryExecution().executedPlan(), "")
        return original_write(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(spy_write))
    setting("spark.sql.shuffle.partitions", 11)
    refresh_sessions(samples.make_df(spark, events[350:]), as_of, root)
    assert set(scan_consumers) == {"ShuffledHashJoin"}


def test_feed_event_id_range_is_pushed_down_to_scan(spark, small_data, plan_of):
    feed = [
        samples.make_feed_line(n, samples.make_event(n, samples.DONE, None))
        for n in (70, 90)
    ]
    lines_df = parse_lines(samples.make_df(spark, feed, EVENT_FEED))
    plan = plan_of(select_new_events(lines_df, read_events(spark, small_data)))
    assert "GreaterThanOrEqual(event_id,70), LessThanOrEqual(event_id,90)" in plan
