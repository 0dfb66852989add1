"""Tests that approximate results stay within their error bounds of the exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import explode, lit

from fetchlens.analytics import sketches
from fetchlens.plans import analyses
from fetchlens.sources.schemas import DOUBLE, STRING, build_schema
from tests.compare import run_sql
from tests.samples import DONE, FAILED, make_df

EXACT_REACH_SQL = """
SELECT provider_id, date_trunc('month', created_at)::DATE AS month_start,
       count(DISTINCT thread_id), count(DISTINCT user_id), count(DISTINCT account_id)
FROM attempt_events
WHERE provider_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY CUBE (provider_id, month_start)
"""


@pytest.fixture(scope="module")
def lengths() -> dict[str, list[float]]:
    rng = random.Random(1)
    return {
        f"size-{size}": sorted(
            math.ceil(rng.expovariate(0.001)) / 10 for _ in range(size)
        )
        for size in (*range(1, 12), 49, 99, 101, 2_001, 30_000)
    }


@pytest.fixture(scope="module")
def sessions(spark, lengths):
    schema = build_schema(
        user_id=STRING,
        account_id=STRING,
        provider_name=STRING,
        provider_id=STRING,
        session_hours=DOUBLE,
    )
    rows = [
        {"user_id": group, "provider_id": group, "session_hours": hours}
        for group, values in lengths.items()
        for hours in values
    ]
    return make_df(spark, rows, schema).repartition(8)


def is_rank_within_bounds(
    sorted_values: list[float], value: float, min_rank: int, max_rank: int
) -> bool:
    first_rank = bisect_left(sorted_values, value) + 1
    last_rank = bisect_right(sorted_values, value)
    return max(first_rank, min_rank) <= min(last_rank, max_rank)


def test_approx_medians_are_within_one_percent_rank_error(sessions, lengths):
    rows = sketches.session_median_approx(sessions).collect()
    assert len(rows) == len(lengths)
    for row in rows:
        values = lengths[row.user_id]
        n = len(values)
        assert (row.sessions, row.min_hours, row.max_hours) == (
            n,
            values[0],
            values[-1],
        )
        assert is_rank_within_bounds(
            values, row.p50_hours, math.ceil(49 * n / 100), 51 * n // 100 + 1
        )


def test_approx_quantiles_are_monotonic_and_within_one_percent_rank_error(
    sessions, lengths
):
    rows = sketches.session_quantiles_approx(sessions).orderBy("quantile_no").collect()
    all_values = sorted(hours for values in lengths.values() for hours in values)
    for group, values in (lengths | {None: all_values}).items():
        quantiles = [row.session_hours for row in rows if row.provider_id == group]
        n = len(values)
        assert len(quantiles) == 101
        assert quantiles == sorted(quantiles)
        assert (quantiles[0], quantiles[100]) == (values[0], values[-1])
        for q, hours in enumerate(quantiles):
            assert is_rank_within_bounds(
                values, hours, (q - 1) * n // 100, math.ceil((q + 1) * n / 100)
            )


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_rows = [
        tuple(row.values()) for row in run_sql(EXACT_REACH_SQL, data_dir).to_pylist()
    ]
    approx_rows = analyses.distinct_reach_approx(spark, data_dir).collect()
    assert len(approx_rows) == len(exact_rows)
    estimates = {row[:2]: row[2:] for row in approx_rows}
    for row in exact_rows:
        assert estimates[row[:2]] == pytest.approx(row[2:], rel=0.05)


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, setting
):
    setting("spark.sql.adaptive.enabled", False)
    total_rows = 200_000
    exact_counts = Counter({'"odd", [name]\\': 30_000, "": 1_000, "light": 499})
    account_ids = [
        *exact_counts.elements(),
        *(f"rare-{n}" for n in range(total_rows - exact_counts.total())),
        None,
    ]
    random.Random(2).shuffle(account_ids)
    events_df = make_df(
        spark,
        [{"account_id": account} for account in account_ids],
        build_schema(account_id=STRING),
    )
    status_col = explode(lit([FAILED, DONE])).alias("status")
    events_df = events_df.select(
        "*", lit("p1").alias("provider_id"), status_col
    ).coalesce(3)

    rows = sketches.failure_heavy_hitters(events_df).collect()
    assert {row.account_id for row in rows} == exact_counts.keys() - {"light"}
    for row in rows:
        assert (row.provider_id, row.total_rows) == ("p1", total_rows)
        assert (
            0 <= row.estimated_rows - exact_counts[row.account_id] <= total_rows / 4000
        )
