"""Spark session setup and configuration helpers for the CLI and tests."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MIN_SCAN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
# A task needs about 150 MB of memory to sort or group this many events.
ROWS_PER_TASK = 500_000

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Splitting a skewed join key is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column doubles the time needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Batches reuse the same plans, which generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Use RocksDB because a day of events is too much streaming state to keep on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partitions are left to ``spark-submit``.

    These settings do not affect results, so the library also works with any other session.
    """
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("fetchlens")
        .config(map=merged_settings)
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a partition count that saturates the cluster, for layouts that are never coalesced."""
    return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def compute_task_count(rows: DataFrame, size: int | None = None) -> int:
    """Return the number of tasks needed to process ``rows`` at :data:`ROWS_PER_TASK` rows each.

    Triggers a count unless the row count is passed as ``size``.
    """
    return math.ceil((rows.count() if size is None else size) / ROWS_PER_TASK)


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def using_shuffle_partitions(
    spark: SparkSession, partitions: int
) -> AbstractContextManager:
    return using_settings(spark, {_SHUFFLE_PARTITIONS_SETTING: partitions})


def using_bounded_tasks(
    rows: DataFrame, size: int | None = None
) -> AbstractContextManager:
    """Temporarily raise scan and shuffle partitions to :func:`compute_task_count` of the stored rows.

    Spark sizes scan tasks by compressed bytes and uses a fixed number of shuffle partitions. Events
    are ten times larger in memory than on disk, so tasks would otherwise spill on a large log.
    """
    spark = rows.sparkSession
    task_count = compute_task_count(rows, size)
    current_settings = {
        _MIN_SCAN_PARTITIONS_SETTING: int(
            spark.conf.get(_MIN_SCAN_PARTITIONS_SETTING, None)
            or spark.sparkContext.defaultParallelism
        ),
        _SHUFFLE_PARTITIONS_SETTING: get_shuffle_partitions(spark),
    }
    return using_settings(
        spark,
        {
            name: task_count
            for name in current_settings
            if current_settings[name] < task_count
        },
    )
