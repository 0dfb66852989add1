"""Test the generic operators against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit

from fetchlens.operators import sequences
from fetchlens.operators.components import find_connected_components
from fetchlens.operators.equations import solve_conjugate_gradient
from fetchlens.operators.joins import compare_versions, null_safe_join
from fetchlens.operators.quantiles import compute_exact_percentiles
from fetchlens.operators.ranking import filter_top_tiers, with_global_rank
from fetchlens.operators.slicing import (
    EVENT_ORDER,
    HOT_KEY_ROWS_SETTING,
    SLICE_COLUMN,
    slice_by_time,
    apply_with_hot_key_slicing,
)
from fetchlens.sources.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, build_schema
from tests.samples import make_df

KEY = ["key"]
STEP_SCHEMA = build_schema(
    key=STRING, created_at=TIMESTAMP_NTZ, event_id=LONG, value=LONG
)
KEY_VALUE_SCHEMA = build_schema(key=STRING, value=LONG)


def table(spark, schema, rows):
    return make_df(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


@pytest.fixture(scope="module")
def steps() -> list[tuple]:
    """Return events with dense hours, empty hours and many ties, sorted by timestamp and ID."""
    rng = random.Random(3)
    rows = [
        (
            rng.choices(["busy", "quiet", None], [20, 1, 3])[0],
            datetime(1969, 12, 31) + timedelta(minutes=15 * rng.randrange(200)),
            event_id,
            rng.randrange(1000) if rng.random() < 0.25 else None,
        )
        for event_id in range(600)
    ]
    return sorted(rows, key=lambda row: row[1:3])


def group_timelines_by_key(steps: list[tuple]) -> dict:
    by_key = defaultdict(list)
    for key, *step in steps:
        by_key[key].append(step)
    return by_key


@pytest.fixture(params=["by time", "hot keys", "not at all"])
def on_slices(request, spark, setting, steps):
    """Return a function that applies an operator to ``steps`` using the given slicing strategy."""
    df = table(spark, STEP_SCHEMA, steps)
    if request.param == "by time":
        return lambda transform: transform(slice_by_time(df))
    setting(HOT_KEY_ROWS_SETTING, 100 if request.param == "hot keys" else 10**6)
    return lambda transform: apply_with_hot_key_slicing(df.union(df), KEY, transform)


def test_with_next_matches_brute_force(on_slices, steps):
    expected = [
        (step[1], next_step and next_step[1])
        for timeline in group_timelines_by_key(steps).values()
        for step, next_step in pairwise([*timeline, None])
    ]
    result_df = on_slices(lambda df: sequences.with_next(df, KEY, ["event_id"]))
    assert sorted(result_df.select("event_id", "next.event_id").collect()) == sorted(
        expected
    )


def test_running_min_matches_brute_force(on_slices, steps):
    expected = [
        (
            step[1],
            min((v for *_, v in timeline[: index + 1] if v is not None), default=None),
        )
        for timeline in group_timelines_by_key(steps).values()
        for index, step in enumerate(timeline)
    ]
    result_df = on_slices(
        lambda df: sequences.with_running_min(df, KEY, "low", col("value"))
    )
    assert sorted(result_df.select("event_id", "low").collect()) == sorted(expected)


def test_preceding_max_excludes_rows_with_same_timestamp(spark, steps):
    expected = [
        (
            event_id,
            max(
                (v for t, _, v in timeline if t < created_at and v is not None),
                default=None,
            ),
        )
        for timeline in group_timelines_by_key(steps).values()
        for created_at, event_id, _ in timeline
    ]
    df = slice_by_time(table(spark, STEP_SCHEMA, steps))
    df = sequences.with_preceding_max(df, KEY, "high", col("value"))
    assert sorted(df.select("event_id", "high").collect()) == sorted(expected)


def test_running_min_supports_descending_order(spark, steps):
    expected = [
        (step[1], min((v for *_, v in timeline[index:] if v is not None), default=None))
        for timeline in group_timelines_by_key(steps).values()
        for index, step in enumerate(timeline)
    ]
    df = slice_by_time(table(spark, STEP_SCHEMA, steps))
    desc_order = list(map(desc, EVENT_ORDER))
    df = sequences.with_running_min(df, KEY, "low", col("value"), desc_order)
    assert sorted(df.select("event_id", "low").collect()) == sorted(expected)


def test_aggregate_spans_matches_range_join(spark, steps):
    expected = []
    for key, timeline in group_timelines_by_key(steps).items():
        boundaries = sorted(
            {created_at for created_at, _, value in timeline if value is not None}
        )
        for start, end in pairwise([None, *boundaries, None]):
            event_ids = [
                n
                for t, n, _ in timeline
                if (not start or t >= start) and (not end or t < end)
            ]
            expected += (
                [(key, start, end, len(event_ids), max(event_ids))] if event_ids else []
            )
    df = slice_by_time(table(spark, STEP_SCHEMA, steps))
    measures = {"rows": (F.sum, lit(1)), "top": (F.max, col("event_id"))}
    result_df = sequences.aggregate_spans(
        df, KEY, col("created_at"), col("value").isNotNull(), measures
    )
    assert Counter(result_df.collect()) == Counter(expected)


def test_hot_key_is_split_when_all_timestamps_are_equal(spark, setting):
    setting(HOT_KEY_ROWS_SETTING, 1000)
    skewed_df = spark.range(16_000).select(
        lit("storm").alias("key"),
        lit(0).alias("created_at"),
        col("id").alias("event_id"),
    )
    sizes = apply_with_hot_key_slicing(
        skewed_df, KEY, lambda df: df.groupBy(SLICE_COLUMN).count()
    ).collect()
    assert sum(size for _, size in sizes) == 16_000
    assert max(size for _, size in sizes) < 4_000


def test_slices_per_day_match_shuffle_partition_count(spark, setting):
    setting("spark.sql.shuffle.partitions", 720)
    rows = [
        ("key", datetime(2025, 1, 1) + timedelta(minutes=m), m, 0) for m in range(1440)
    ]
    assert (
        len(
            set(
                slice_by_time(table(spark, STEP_SCHEMA, rows))
                .select(SLICE_COLUMN)
                .collect()
            )
        )
        == 720
    )


def test_exact_percentiles(spark):
    rng = random.Random(5)
    groups = {
        "wide": [rng.randrange(-(10**6), 10**9) for _ in range(301)],
        "tied": [rng.choice([-1, 0, 16_383, 16_384]) for _ in range(100)],
        None: [7],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = [
        (
            key,
            len(v),
            *(sorted(v)[math.ceil(len(v) * p / 100) - 1] for p in percentiles.values()),
        )
        for key, v in groups.items()
    ]
    result_df = compute_exact_percentiles(
        table(spark, KEY_VALUE_SCHEMA, rows), KEY, "value", percentiles
    )
    assert Counter(result_df.collect()) == Counter(expected)


@pytest.mark.parametrize("limit", [None, 1, 700, 5000])
def test_global_rank_is_consecutive_across_partitions(spark, setting, limit):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    ranked_df = with_global_rank(spark.range(2000), [desc("id")], limit)
    assert (
        sorted(ranked_df.collect())
        == [(rank, 2000 - rank) for rank in range(1, 2001)][:limit]
    )


@pytest.mark.parametrize(
    ("limit", "rows"), [(0, 0), (1, 2), (2, 2), (3, 3), (4, 6), (99, 7)]
)
def test_top_tiers_include_ties_and_sort_nulls_last(spark, limit, rows):
    ranked = [("b", 1), ("b", 1), ("b", None), ("a", 9), ("a", 9), ("a", 9), (None, 5)]
    top_df = filter_top_tiers(
        table(spark, KEY_VALUE_SCHEMA, ranked), ["key", "value"], limit
    )
    assert Counter(top_df.collect()) == Counter(ranked[:rows])


def test_connected_components_handle_long_chains(spark):
    rng = random.Random(7)
    chain = rng.sample(range(100, 220), 120)
    rows = [
        (f"link-{n}", node) for n, edge in enumerate(pairwise(chain)) for node in edge
    ]
    rows += [("hub", node) for node in range(50, 90)] + [
        (None, 1),
        (None, 2),
        ("alone", 3),
    ]
    expected = (
        dict.fromkeys(chain, 100)
        | dict.fromkeys(range(50, 90), 50)
        | {1: 1, 2: 2, 3: 3}
    )
    components_df = find_connected_components(
        table(spark, KEY_VALUE_SCHEMA, rows), "value", "key"
    )
    assert sorted(components_df.collect()) == sorted(expected.items())


def solve_linear_system(spark, matrix: np.ndarray, targets: list):
    entries = [(i, j, value) for (i, j), value in np.ndenumerate(matrix)]
    weights_df = table(spark, build_schema(row=LONG, node=LONG, weight=DOUBLE), entries)
    rows = zip(range(len(matrix)), targets, matrix.diagonal(), strict=True)

    def multiply(vector_df):
        terms_df = weights_df.join(vector_df, "node").select(
            "row", col("weight") * col("input")
        )
        return terms_df.toDF("node", "product")

    equations_df = table(
        spark, build_schema(node=LONG, target=DOUBLE, diagonal=DOUBLE), rows
    )
    return solve_conjugate_gradient(equations_df, multiply)


def test_conjugate_gradient_matches_direct_solution_and_keeps_only_latest_checkpoint(
    spark,
):
    rng = np.random.default_rng(0)
    factor = rng.normal(size=(8, 8))
    targets = rng.normal(size=8)
    matrix = factor @ factor.T + 0.01 * np.eye(8)
    solution_df = solve_linear_system(spark, matrix, targets)
    expected = np.linalg.solve(matrix, targets)
    assert [value for _, value in sorted(solution_df.collect())] == pytest.approx(
        expected, rel=1e-8
    )
    latest_dir = Path(urlparse(solution_df.inputFiles()[0]).path).parent
    assert list(latest_dir.parent.iterdir()) == [latest_dir]


@pytest.mark.parametrize("target", [None, math.nan, math.inf])
def test_conjugate_gradient_raises_on_null_or_non_finite_target(spark, target):
    with pytest.raises(ArithmeticError, match="null or not finite"):
        solve_linear_system(spark, np.eye(2), [0.0, target])


def test_compare_versions_is_null_safe(spark):
    before_df = table(
        spark, KEY_VALUE_SCHEMA, [(None, None), ("a", 1), ("b", None), ("gone", None)]
    )
    after_df = table(
        spark, KEY_VALUE_SCHEMA, [(None, None), ("a", 1), ("b", 2), ("", None)]
    )
    change_kinds = dict(
        compare_versions(before_df, after_df, KEY)
        .select("key", "change_kind")
        .collect()
    )
    assert change_kinds == {
        None: "kept",
        "a": "kept",
        "b": "changed",
        "gone": "removed",
        "": "added",
    }


def test_null_safe_join_to_own_aggregate_uses_skew_join(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(50_000, numPartitions=8).withColumn("key", least("id", lit(100)))
    joined_df = null_safe_join(df, df.groupBy("key").count(), KEY)
    assert joined_df.toArrow().num_rows == 50_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
