"""Exact outcome counts for every combination of the dashboard's filter dimensions."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, grouping, grouping_id

from fetchlens.functions.numbers import sum_columns
from fetchlens.functions.outcomes import COUNT_COLUMNS, OUTCOMES, outcome_counts
from fetchlens.functions.times import week_of
from fetchlens.report.rates import RATE_INPUT_COLUMNS
from fetchlens.report.segments import with_segment
from fetchlens.report.threads import attempts

FILTER_DIMENSIONS = ("provider_name", "initiator", "week_start")


def outcome_cube(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Cube outcome counts and distinct accounts by segment, provider, initiator and week.

    ``rolled_up`` is a bitmask that identifies each of the 16 grouping sets and distinguishes a
    rolled-up dimension from a real null: segment = 8, provider = 4, initiator = 2, week = 1.

    Each account belongs to one segment, so even distinct account counts are additive across
    segments. Only the other three dimensions are expanded per account, after pre-aggregation.
    """
    account_counts = (
        attempts(events, *RATE_INPUT_COLUMNS)
        .withColumn("week_start", week_of("created_at"))
        .groupBy("account_id", *FILTER_DIMENSIONS)
        .agg(*outcome_counts(*OUTCOMES))
    )
    grouping_sets = [
        ["account_id", *dimensions]
        for size in range(len(FILTER_DIMENSIONS) + 1)
        for dimensions in combinations(FILTER_DIMENSIONS, size)
    ]
    account_cube = account_counts.groupingSets(
        grouping_sets, "account_id", *FILTER_DIMENSIONS
    ).agg(grouping_id().alias("left_out"), *sum_columns(*COUNT_COLUMNS))
    group_keys = ["left_out", *FILTER_DIMENSIONS]
    rollup_mask = grouping("seg") * 2 ** len(FILTER_DIMENSIONS) + col("left_out")
    return (
        with_segment(account_cube, rules)
        .groupBy("seg", *group_keys)
        .agg(*sum_columns(*COUNT_COLUMNS), count("account_id").alias("accounts"))
        .groupingSets([["seg", *group_keys], group_keys], "seg", *group_keys)
        .agg(
            rollup_mask.cast("int").alias("rolled_up"),
            *sum_columns(*COUNT_COLUMNS, "accounts")
        )
        .select("rolled_up", "seg", *FILTER_DIMENSIONS, *COUNT_COLUMNS, "accounts")
    )
