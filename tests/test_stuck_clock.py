"""Tests that a hot key with a third of all events at one timestamp is sliced without changing results."""

from collections import Counter
from datetime import datetime

import pytest

from fetchlens.analytics.thread_flow import path_pieces, thread_paths, thread_steps
from fetchlens.models.attempt_success import build_attempt_examples
from fetchlens.operators.slicing import (
    HOT_KEY_ROWS_SETTING,
    SLICE_COLUMN,
    SkewSlicer,
    apply_with_hot_key_slicing,
)
from fetchlens.plans.catalog import get_named_queries
from fetchlens.plans.sql import load_sql
from fetchlens.report.threads import CONNECTION_KEY
from fetchlens.sources.readers import read_events
from tests import samples
from tests.compare import assert_same_rows, run_sql

STUCK_AT = datetime(2025, 3, 15, 12)


@pytest.fixture(scope="module")
def stuck_data(tmp_path_factory) -> str:
    hot_key_fields = {
        "user_id": "ann",
        "provider_id": "p1",
        "created_at": STUCK_AT,
        "loaded_at": STUCK_AT,
    }
    events = [
        row if row["event_id"] % 3 else row | hot_key_fields
        for row in samples.make_edge_case_events(5, 900)
    ]
    return samples.write_tables(tmp_path_factory.mktemp("stuck"), attempt_events=events)


@pytest.fixture(autouse=True)
def low_threshold(setting):
    setting(HOT_KEY_ROWS_SETTING, 50)


def test_only_skewed_log_is_split_into_balanced_ranges(spark, stuck_data, awkward_data):
    assert not SkewSlicer(read_events(spark, awkward_data)).is_crowded
    events_df = read_events(spark, stuck_data)
    slicer = SkewSlicer(events_df)
    assert slicer.is_crowded
    slice_sizes = Counter(
        slicer.cut(events_df, CONNECTION_KEY).select(SLICE_COLUMN).collect()
    )
    assert max(slice_sizes.values()) < slice_sizes.total() / 6


@pytest.mark.parametrize(
    "name",
    [
        "login_intervals",
        "failure_streaks",
        "retry_success_by_wait",
        "outcomes_by_login_age",
        "connection_health",
        "stream_prompt_resolution",
    ],
)
def test_results_match_reference_sql(spark, stuck_data, name):
    assert_same_rows(
        get_named_queries()[name](spark, stuck_data),
        run_sql(load_sql(name), stuck_data),
    )


def test_model_inputs_are_independent_of_slicing(spark, setting, stuck_data):
    range_sliced_df = build_attempt_examples(read_events(spark, stuck_data))
    setting(HOT_KEY_ROWS_SETTING, 10**6)
    assert_same_rows(
        range_sliced_df, build_attempt_examples(read_events(spark, stuck_data))
    )


@pytest.mark.parametrize("name", ["login_intervals", "failure_streaks"])
def test_lost_shuffle_output_is_recomputed_with_same_slice_boundaries(
    spark, setting, stuck_data, name
):
    """Simulate executor loss by unregistering every second shuffle map output."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    result_df = get_named_queries()[name](spark, stuck_data)
    existing_shuffle_ids = get_shuffle_ids()
    expected = Counter(result_df.collect())
    query_shuffle_ids = get_shuffle_ids() - existing_shuffle_ids
    for shuffle_id in query_shuffle_ids:
        for map_index in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, block_manager_id)
    num_remaining_outputs = sum(map(tracker.getNumAvailableOutputs, query_shuffle_ids))

    assert Counter(result_df.collect()) == expected
    assert (
        sum(map(tracker.getNumAvailableOutputs, query_shuffle_ids))
        > num_remaining_outputs
    )


def test_large_thread_is_aggregated_into_one_partial_path_per_slice(spark):
    statuses = [samples.LOGIN, samples.FAILED, samples.FAILED] * 2_000
    events = [
        samples.make_event(n, status, STUCK_AT, thread_id="huge")
        for n, status in enumerate(statuses)
    ]
    events_df = samples.make_df(spark, events)
    partial_paths_df = apply_with_hot_key_slicing(
        thread_steps(events_df), ["thread_id"], path_pieces
    )
    assert sorted(row[SLICE_COLUMN] for row in partial_paths_df.collect()) == list(
        range(8)
    )
    expected_path = " > ".join([samples.LOGIN, samples.FAILED] * 2_000)
    assert thread_paths(events_df).collect() == [(expected_path, 1, 1.0, 1)]
