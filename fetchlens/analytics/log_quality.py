"""Data quality, consistency and ingestion lag metrics for the event log."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lower,
    min_by,
    trim,
    when,
    zeroifnull,
)

from fetchlens.functions.numbers import total, sum_columns
from fetchlens.functions.outcomes import OUTCOMES, has_outcome
from fetchlens.functions.times import DAY, HOUR, SECOND, truncate_to_date, elapsed
from fetchlens.operators.joins import null_safe_join
from fetchlens.operators.quantiles import compute_exact_percentiles
from fetchlens.operators.sequences import with_running_min
from fetchlens.operators.slicing import apply_with_hot_key_slicing
from fetchlens.report.threads import all_not_null, winning_event
from fetchlens.session import using_bounded_tasks
from fetchlens.sources.schemas import EVENT
from fetchlens.sources.scratch import materialize

_ATTRIBUTION_COLUMNS = {
    "users": "user_id",
    "accounts": "account_id",
    "providers": "provider_id",
    "initiators": "initiator",
}


def event_log_quality(events: DataFrame) -> DataFrame:
    """Count duplicates, resent events, null fields, invalid statuses and clock skew per load date.

    An event is *resent* if an event with a lower id has the same content. The resent count is the
    number of events minus the number of first occurrences, which avoids an event-level join.
    Nearly every event forms its own group, so the result is materialized eagerly in bounded tasks.
    """
    no_outcome = ~has_outcome(*OUTCOMES)
    quality_checks = {
        "no_thread": isnull("thread_id"),
        "no_user": isnull("user_id"),
        "no_account": isnull("account_id"),
        "no_provider": isnull("provider_id"),
        "no_time": isnull("created_at"),
        "no_outcome": no_outcome,
        "misspelled": no_outcome & has_outcome(*OUTCOMES, status=lower(trim("status"))),
        "clock_ahead": col("created_at") > col("loaded_at"),
    }
    dated_events = events.withColumn("load_date", truncate_to_date("loaded_at"))
    daily_counts = (
        dated_events.withColumns(quality_checks)
        .groupBy("event_id", "load_date", *quality_checks)
        .count()
        .groupBy("load_date")
        .agg(
            F.sum("count").alias("loaded_rows"),
            count("*").alias("events"),
            *(count_if(name).alias(name) for name in quality_checks),
        )
    )
    original_counts = (
        dated_events.groupBy(*(name for name in EVENT.names if name != "event_id"))
        .agg(min_by("load_date", "event_id").alias("load_date"))
        .groupBy("load_date")
        .agg(count("*").alias("originals"))
    )
    quality_report = daily_counts.join(original_counts, "load_date", "left").select(
        "load_date",
        "loaded_rows",
        (col("loaded_rows") - col("events")).alias("repeated_rows"),
        (col("events") - zeroifnull("originals")).alias("resent"),
        *quality_checks,
    )
    with using_bounded_tasks(events):
        return materialize(quality_report)


def thread_conflicts(events: DataFrame) -> DataFrame:
    """Find threads whose events have conflicting users, accounts, providers or initiators.

    A cheap min/max comparison detects conflicts, so distinct counts run only on those threads.
    """
    thread_events = events.filter(all_not_null("thread_id"))
    has_conflict = reduce(
        or_, (F.min(name) != F.max(name) for name in _ATTRIBUTION_COLUMNS.values())
    )
    conflicting_threads = (
        thread_events.groupBy("thread_id")
        .agg(has_conflict.alias("disagrees"))
        .filter("disagrees")
    )
    return (
        null_safe_join(
            thread_events, materialize(conflicting_threads), ["thread_id"], "left_semi"
        )
        .groupBy("thread_id", *_ATTRIBUTION_COLUMNS.values())
        .agg(
            count_distinct("event_id").alias("event_count"),
            winning_event(among=all_not_null("provider_id")).alias("winner"),
        )
        .groupBy("thread_id")
        .agg(
            *sum_columns("event_count"),
            *(
                count_distinct(column).alias(name)
                for name, column in _ATTRIBUTION_COLUMNS.items()
            ),
            F.max("winner")["event_id"].alias("winner_event_id"),
        )
    )


def late_arrival_profile(events: DataFrame) -> DataFrame:
    """Summarize ingestion lag in seconds and count out-of-order events per event date.

    An event is out of order (``overtaken``) if a later event in its thread was loaded before it.
    """
    # Key events with a null thread_id by event_id so that each gets its own window partition.
    partition_keys = ["thread_id", "loner"]
    fallback_key = when(isnull("thread_id"), col("event_id")).alias("loner")
    timestamped_events = events.filter(all_not_null("created_at")).select(
        "thread_id", fallback_key, "event_id", "created_at", "loaded_at"
    )
    # Break ties by latest load first, so simultaneous events do not mark each other out of order.
    latest_first = [desc("created_at"), desc("loaded_at"), desc("event_id")]

    def with_min_loaded_at(df: DataFrame) -> DataFrame:
        return with_running_min(
            df, partition_keys, "rival_loaded_at", col("loaded_at"), latest_first
        )

    lag = col("lag")
    event_count = col("event_count")
    lag_histogram = materialize(
        apply_with_hot_key_slicing(
            timestamped_events, partition_keys, with_min_loaded_at, latest_first
        )
        .groupBy(
            truncate_to_date("created_at").alias("event_date"),
            elapsed("created_at", "loaded_at", SECOND).alias("lag"),
        )
        .agg(
            count("*").alias("event_count"),
            count_if(col("rival_loaded_at") < col("loaded_at")).alias("overtaken"),
        )
    )
    percentiles = compute_exact_percentiles(
        lag_histogram,
        ["event_date"],
        "lag",
        {"p50_lag": 50, "p99_lag": 99},
        weight="event_count",
    )
    tail_stats = lag_histogram.groupBy("event_date").agg(
        F.max(lag).alias("max_lag"),
        total(when(lag > HOUR // SECOND, event_count)).alias("over_hour"),
        total(when(lag > DAY // SECOND, event_count)).alias("over_day"),
        *sum_columns("overtaken"),
    )
    return percentiles.withColumnRenamed("size", "event_count").join(
        tail_stats, "event_date"
    )
