"""Split each key's timeline into slices, so that no task has to sort all rows of a skewed key.

A slice is a contiguous, time-ordered range of one key's rows, identified by :data:`SLICE_COLUMN`;
null means the key is unsliced. The operators in :mod:`fetchlens.operators.sequences` take sliced
rows, and their results do not depend on the slice boundaries. The sampling in this module therefore
affects only partitioning, never results.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    lit,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from fetchlens.functions.times import DAY, EPOCH, HOUR, elapsed, timestamp_literal
from fetchlens.session import get_shuffle_partitions

Order = Sequence[Column | str]
Aggregate = Callable[[Column | str], Column]

EVENT_ORDER = ("created_at", "event_id")
SLICE_COLUMN = "_slice"

HOT_KEY_ROWS_SETTING = "spark.fetchlens.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
# Expected number of sampled rows for a key at the hot key threshold; sets the sampling fraction.
_SAMPLE_HITS = 20


def slice_by_time(df: DataFrame) -> DataFrame:
    """Slice every key into fixed-width time buckets.

    Slices are one hour wide, or narrower if needed to spread one day of a single key across all
    shuffle partitions.
    """
    width = min(HOUR, DAY / get_shuffle_partitions(df.sparkSession))
    return df.withColumn(
        SLICE_COLUMN, elapsed(timestamp_literal(EPOCH), "created_at", width)
    )


def _slice_by_range(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    repartitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys, *order
    )
    return repartitioned.withColumn(SLICE_COLUMN, spark_partition_id())


class SkewSlicer:
    """Detects skew among long-lived ``keys`` in ``events``, and slices rows derived from them.

    A key is *skewed* if its estimated row count exceeds an average partition. With no skewed keys,
    nothing is sliced and the operators need a single shuffle. Skewed keys are sliced by time. If a
    time slice is itself too large for a partition (``is_crowded``), for example because of a stuck
    clock, all rows are range-partitioned instead, at the cost of one extra shuffle.
    """

    def __init__(
        self, events: DataFrame, keys: Sequence[str] = ("user_id", "provider_id")
    ):
        num_partitions = get_shuffle_partitions(events.sparkSession)
        key_hash = xxhash64(*keys)
        sample, estimated_size = _sample_for_size_estimate(
            events.select(key_hash.alias("key_hash"))
        )
        largest_keys = (
            sample.rollup("key_hash").agg(estimated_size).orderBy(desc("size"))
        )
        key_sizes = dict(largest_keys.take(num_partitions + 1))
        avg_partition_size = key_sizes.pop(None, 0) / num_partitions
        hot_key_threshold = _get_hot_key_threshold(events)
        # Without this floor, a key sampled only once or twice would look skewed in a small log.
        skew_threshold = max(avg_partition_size, 2 * hot_key_threshold / _SAMPLE_HITS)
        skewed_hashes = [
            key for key, row_count in key_sizes.items() if row_count > skew_threshold
        ]
        self._is_busy = lit(False)
        self.is_crowded = False
        if skewed_hashes:
            self._is_busy = key_hash.isin(skewed_hashes)
            sample, estimated_size = _sample_for_size_estimate(
                slice_by_time(events.select("created_at").dropna())
            )
            (max_slice_size,) = (
                sample.groupBy(SLICE_COLUMN)
                .agg(estimated_size)
                .agg(zeroifnull(F.max("size")))
                .first()
            )
            self.is_crowded = max_slice_size > max(
                avg_partition_size, hot_key_threshold
            )

    def cut(
        self, df: DataFrame, keys: Sequence[str], order: Order = EVENT_ORDER
    ) -> DataFrame:
        """Slice rows by ``order``, which must start with ``created_at`` and have no ties."""
        if self.is_crowded:
            return _slice_by_range(df, keys, order)
        return slice_by_time(df).withColumn(
            SLICE_COLUMN, when(self._is_busy, col(SLICE_COLUMN))
        )

    def cut_between_instants(
        self, df: DataFrame, keys: Sequence[str], aggregations: Mapping[str, Aggregate]
    ) -> DataFrame:
        """Slice rows without splitting a timestamp, aggregating its rows into one if necessary."""
        if self.is_crowded:
            agg_exprs = (
                agg_fn(name).alias(name) for name, agg_fn in aggregations.items()
            )
            df = df.groupBy(*keys, "created_at").agg(*agg_exprs)
        return self.cut(df, keys, ["created_at"])


def apply_with_hot_key_slicing(
    events: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    order: Order = EVENT_ORDER,
) -> DataFrame:
    """Deduplicate events and apply ``transform``, slicing only the hot keys found by sampling.

    Intended for keys that almost always have few rows, such as threads. For those, deduplication
    and the transform share one shuffle and one sort. Hot keys are deduplicated map-side before any
    shuffle and then range-partitioned by ``order``, which works even if all their events share one
    timestamp. ``order`` must include ``event_id``.
    """
    hot_hashes = _find_hot_key_hashes(events, keys)
    is_hot = xxhash64(*keys).isin(hot_hashes)
    previous_id = lag("event_id").over(Window.partitionBy(*keys).orderBy(*order))
    regular_events = (
        events.filter(~is_hot)
        .withColumn("_is_copy", previous_id.eqNullSafe(col("event_id")))
        .filter(~col("_is_copy"))
        .drop("_is_copy")
    )
    result = transform(regular_events.withColumn(SLICE_COLUMN, lit(None).cast("int")))
    if hot_hashes:
        hot_events = events.filter(is_hot).distinct()
        result = result.unionByName(transform(_slice_by_range(hot_events, keys, order)))
    return result


def _find_hot_key_hashes(events: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the largest hot keys.

    The list is capped; any hot key it omits holds at most a quarter of an average partition.
    """
    sample, estimated_size = _sample_for_size_estimate(events.select(*keys))
    key_sizes = sample.groupBy(xxhash64(*keys)).agg(estimated_size)
    hot_keys = key_sizes.filter(col("size") >= _get_hot_key_threshold(events)).orderBy(
        desc("size")
    )
    return [
        key_hash
        for key_hash, _ in hot_keys.take(
            4 * get_shuffle_partitions(events.sparkSession)
        )
    ]


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def _sample_for_size_estimate(df: DataFrame) -> tuple[DataFrame, Column]:
    """Return a sample and an aggregate expression that estimates a group's full ``size``."""
    fraction = min(1.0, _SAMPLE_HITS / _get_hot_key_threshold(df))
    return df.sample(fraction, seed=0), (count("*") / fraction).alias("size")
