"""Attempt concurrency metrics for capacity planning.

A thread runs from its first event to its last, inclusive. A sweep line turns starts and ends into
+1 and -1 deltas, whose running sum is the number of concurrent threads. The sum is computed within
short time slices first and then across slices, so no task has to sort a whole day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from fetchlens.functions.numbers import int_div, sum_columns
from fetchlens.functions.times import (
    DAY,
    MICROSECOND,
    truncate_to_date,
    explode_date_range,
    epoch_micros,
    from_epoch_micros,
)
from fetchlens.report.threads import all_not_null, winning_event
from fetchlens.session import get_shuffle_partitions

_DAY_MICROS = DAY // MICROSECOND
_GROUP_KEYS = ("provider_id", "run_date")
_SUM_COLUMNS = ("step", "threads", "busy_micros")


def attempt_concurrency(events: DataFrame) -> DataFrame:
    """Compute the thread count, peak concurrency and total busy seconds per provider and day.

    ``peak_at`` is the earliest time the peak is reached. Each thread is attributed to the provider
    of its winning event. Rows with a null provider are totals across all threads.
    """
    slice_micros = _DAY_MICROS // get_shuffle_partitions(events.sparkSession)
    slice_window = Window.partitionBy(*_GROUP_KEYS, "slice").orderBy("clock")
    slice_offset = F.sum("step").over(
        Window.partitionBy(*_GROUP_KEYS).orderBy("slice")
    ) - col("step")
    earliest_peak = F.max(struct("level", (-col("clock")).alias("earliness"))).alias(
        "peak"
    )
    return (
        _thread_boundaries(events)
        .groupBy(*_GROUP_KEYS, "clock")
        .agg(*sum_columns(*_SUM_COLUMNS))
        .withColumn("slice", int_div(col("clock"), slice_micros))
        .withColumn("level", F.sum("step").over(slice_window))
        .groupBy(*_GROUP_KEYS, "slice")
        .agg(*sum_columns(*_SUM_COLUMNS), earliest_peak)
        .withColumn("level", slice_offset + col("peak.level"))
        .withColumn("clock", -col("peak.earliness"))
        .groupBy(*_GROUP_KEYS)
        .agg(*sum_columns(*_SUM_COLUMNS), earliest_peak)
        .select(
            *_GROUP_KEYS,
            "threads",
            col("peak.level").alias("peak"),
            from_epoch_micros(-col("peak.earliness")).alias("peak_at"),
            (col("busy_micros") / 1e6).alias("busy_seconds"),
        )
    )


def _thread_boundaries(events: DataFrame) -> DataFrame:
    """Emit start and end rows per thread and day, for its provider and the null-provider total."""
    day_start = epoch_micros(col("run_date").cast("timestamp_ntz"))
    start = greatest(epoch_micros("first_at"), day_start)
    end = least(epoch_micros("last_at"), day_start + _DAY_MICROS)

    def make_boundary(time_micros: Column, *values: Column | float) -> Column:
        fields = (
            lit(value).alias(name)
            for name, value in zip(_SUM_COLUMNS, values, strict=True)
        )
        return struct(time_micros.alias("clock"), *fields)

    boundaries = array(
        make_boundary(start, 1, 1, (end - start).cast("double")),
        make_boundary(end + 1, -1, 0, 0.0),
    )
    return (
        events.filter(all_not_null("thread_id"))
        .groupBy("thread_id")
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            winning_event(["provider_id"], among=all_not_null("provider_id"))[
                "provider_id"
            ].alias("provider"),
        )
        .withColumn(
            "run_date",
            explode_date_range(
                truncate_to_date("first_at"), truncate_to_date("last_at")
            ),
        )
        .withColumn(
            "provider_id", explode(array_distinct(array("provider", lit(None))))
        )
        .select(*_GROUP_KEYS, inline(boundaries))
    )
