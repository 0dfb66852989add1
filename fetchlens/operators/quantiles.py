"""Exact integer quantiles that scale to any group size and value range."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, when

from fetchlens.operators.joins import null_safe_join

BUCKET_BITS = 14


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    weight: str | None = None,
) -> DataFrame:
    """Return each group's values at ranks ``ceil(n * percentile / 100)``, and ``n`` as ``size``.

    Spark's exact percentile holds all distinct values of a group in one task's memory. This instead
    uses a coarse histogram to find the bucket of 16,384 consecutive values containing each rank,
    then scans only those buckets. Null values are ignored. ``weight`` names an optional column of
    frequency weights.
    """

    def reaches_percentile(rank: Column, percentile: int) -> Column:
        return rank * 100 >= col("size") * percentile

    histogram = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.sum(weight or lit(1)).alias("_rows"))
        .withColumn("_band", shiftright(value_col, BUCKET_BITS))
    )
    group_window = Window.partitionBy(*keys)
    preceding_count = col("_before")
    cumulative_count = col("_before") + col("_rows")
    bucket_conditions = [
        reaches_percentile(cumulative_count, p)
        & ~reaches_percentile(preceding_count, p)
        for p in percentiles.values()
    ]
    target_buckets = (
        histogram.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn(
            "_before", F.sum("_rows").over(group_window.orderBy("_band")) - col("_rows")
        )
        .withColumn("size", F.sum("_rows").over(group_window))
        .filter(reduce(or_, bucket_conditions))
        .drop("_rows")
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    percentile_aggs = [
        F.min(
            when(reaches_percentile(col("_position"), percentile), col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return (
        null_safe_join(histogram, target_buckets, [*keys, "_band"])
        .withColumn("_position", preceding_count + F.sum("_rows").over(bucket_window))
        .groupBy(*keys)
        .agg(F.max("size").alias("size"), *percentile_aggs)
    )
