"""Detect heavy keys (heavy hitters) and keep their rows out of shuffles to avoid data skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    greatest,
    inline,
    lit,
    spark_partition_id,
    xxhash64,
)

from fetchlens.session import get_shuffle_partitions
from fetchlens.sources.scratch import materialize

# Upper bound on the number of heavy keys per table, which also limits the broadcast size.
MAX_HEAVY_KEYS = 8_192
# With this many counters per possible heavy key, the sketch's error is a third of the threshold.
_COUNTERS_PER_KEY = 8
_MERGE_GROUPS = 256


def heavy_key_one_in(df: DataFrame) -> int:
    """Return N such that a key is heavy if it has at least 1/N of the rows.

    The threshold is a quarter of an average shuffle partition, with N capped at ``MAX_HEAVY_KEYS``.
    """
    return min(4 * get_shuffle_partitions(df.sparkSession), MAX_HEAVY_KEYS)


def find_heavy_key_candidates(df: DataFrame, key: str) -> DataFrame:
    """Return ``key_hash`` and ``total_rows`` for all heavy keys and a few just below the threshold.

    Each task builds a Misra-Gries sketch, and the sketches are merged in two levels. Spark's
    ``approx_top_k`` implements the mergeable variant from Anderson et al., "A
    High-Performance Algorithm for Identifying Frequent Items in Data Streams" (2017). Its counts
    are upper bounds, so no heavy key is missed.
    """
    threshold_divisor = heavy_key_one_in(df)
    num_counters = lit(_COUNTERS_PER_KEY * threshold_divisor)
    sketch = call_function("approx_top_k_accumulate", xxhash64(key), num_counters)
    merged_sketch = call_function("approx_top_k_combine", "summary", num_counters)
    top_keys = call_function(
        "approx_top_k_estimate", "summary", lit(2 * threshold_divisor)
    )
    return (
        df.select(key, (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(sketch.alias("summary"), count("*").alias("rows"))
        # Group by a constant: a global aggregate of empty input gives an empty sketch, which Spark fails on.
        .groupBy(lit(True))
        .agg(merged_sketch.alias("summary"), F.sum("rows").alias("total_rows"))
        .select("total_rows", inline(top_keys))
        .filter(col("count") >= greatest(lit(2), col("total_rows") / threshold_divisor))
        .select(col("item").alias("key_hash"), "total_rows")
    )


def _join_candidates(df: DataFrame, key: str, candidates: DataFrame) -> DataFrame:
    return df.join(broadcast(candidates), xxhash64(key) == col("key_hash"))


def aggregate_heavy_keys(df: DataFrame, key: str, rank_column: str) -> DataFrame:
    """Return each heavy key with its exact ``group_size`` and minimum ``rank_column`` as ``winner``.

    The result has a broadcast hint. ``df`` is scanned twice, and only partial aggregates are shuffled.
    """
    heavy_keys = (
        _join_candidates(df, key, find_heavy_key_candidates(df, key))
        .groupBy(key, "total_rows")
        .agg(count("*").alias("group_size"), F.min(rank_column).alias("winner"))
        .filter(col("group_size") * heavy_key_one_in(df) >= col("total_rows"))
        .drop("total_rows")
    )
    return broadcast(materialize(heavy_keys))


def skew_aware_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join ``df`` to ``lookup_df``, whose keys must be unique, avoiding skew from heavy keys.

    Lookup rows for heavy keys are broadcast, and only the other keys are shuffled. Both inputs
    are scanned several times, so they should be materialized.
    """
    heavy_lookup_df = _join_candidates(
        lookup_df, key, find_heavy_key_candidates(df, key)
    ).select(lookup_df.columns)
    heavy_lookup_df = broadcast(materialize(heavy_lookup_df))
    non_heavy_df = df.join(heavy_lookup_df, key, "anti").join(lookup_df, key)
    return non_heavy_df.unionByName(df.join(heavy_lookup_df, key))
