"""Analyze events within attempts: status transitions, latency and intermediate errors."""

from datetime import datetime, timedelta
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    sort_array,
    struct,
    when,
)

from fetchlens.functions.outcomes import (
    BLOCKED,
    CAPTCHA,
    FAILED,
    LOGIN,
    OUTCOMES,
    SUCCESS,
    Outcome,
    has_outcome,
)
from fetchlens.functions.times import (
    HOUR,
    MICROSECOND,
    MILLISECOND,
    MINUTE,
    elapsed,
    timestamp_literal,
)
from fetchlens.operators.joins import null_safe_join
from fetchlens.operators.quantiles import compute_exact_percentiles
from fetchlens.operators.ranking import with_global_rank
from fetchlens.operators.sequences import with_next
from fetchlens.operators.slicing import (
    EVENT_ORDER,
    SLICE_COLUMN,
    apply_with_hot_key_slicing,
)
from fetchlens.report.threads import attempts, all_not_null, winning_event
from fetchlens.sources.scratch import materialize

PATH_SEPARATOR = " > "
_THREAD_KEY = ("thread_id",)
_INTERMEDIATE_OUTCOMES = {
    "after_login": LOGIN,
    "after_captcha": CAPTCHA,
    "after_failure": FAILED,
    "after_block": BLOCKED,
}


def thread_steps(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select events whose thread ID, status, timestamp and ``extra_columns`` are all non-null."""
    columns = ("thread_id", *extra_columns, "status", "created_at")
    return events.filter(all_not_null(*columns)).select(*columns, "event_id")


def status_transitions(events: DataFrame) -> DataFrame:
    """Compute the frequency and average duration of each status transition within threads."""
    with_next_event = partial(
        with_next, keys=_THREAD_KEY, columns=["status", "created_at"]
    )
    duration_micros = elapsed("created_at", "next.created_at", MICROSECOND).cast(
        "double"
    )
    transitions = materialize(
        apply_with_hot_key_slicing(thread_steps(events), _THREAD_KEY, with_next_event)
        .filter(all_not_null("next"))
        .groupBy(
            col("status").alias("from_status"), col("next.status").alias("to_status")
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("thread_id").alias("threads"),
            (avg(duration_micros) / 1e6).alias("avg_seconds"),
        )
    )
    outgoing_totals = transitions.groupBy("from_status").agg(
        F.sum("transitions").alias("leaving")
    )
    return null_safe_join(transitions, outgoing_totals, ["from_status"]).select(
        "from_status",
        "to_status",
        "transitions",
        "threads",
        (col("transitions") / col("leaving")).alias("share"),
        "avg_seconds",
    )


def path_pieces(steps: DataFrame) -> DataFrame:
    """Build the partial status path per thread and slice, collapsing consecutive duplicates."""
    statuses = sort_array(collect_list(struct(*EVENT_ORDER, "status")))["status"]
    return (
        with_next(steps, _THREAD_KEY, ["status"])
        .filter(~col("next.status").eqNullSafe(col("status")))
        .groupBy(*_THREAD_KEY, SLICE_COLUMN)
        .agg(array_join(statuses, PATH_SEPARATOR).alias("piece"))
    )


def thread_paths(events: DataFrame) -> DataFrame:
    """Count threads per status sequence and rank the sequences, most common first."""
    partial_paths = sort_array(collect_list(struct(SLICE_COLUMN, "piece")))["piece"]

    def build_status_paths(steps: DataFrame) -> DataFrame:
        path = array_join(partial_paths, PATH_SEPARATOR).alias("status_path")
        return path_pieces(steps).groupBy(*_THREAD_KEY).agg(path)

    threads = apply_with_hot_key_slicing(
        thread_steps(events), _THREAD_KEY, build_status_paths
    )
    path_counts = threads.groupBy("status_path").agg(count("*").alias("threads"))
    ranked_paths = with_global_rank(path_counts, [desc("threads"), asc("status_path")])
    share = col("threads") / ranked_paths.agg(F.sum("threads")).scalar()
    return ranked_paths.select("status_path", "threads", share.alias("share"), "place")


def completion_latency(events: DataFrame) -> DataFrame:
    """Compute latency percentiles per provider and initiator.

    Latency is the time in milliseconds from a thread's first event to its first completion.
    """
    group_columns = ["provider_id", "initiator"]
    completion = when(
        has_outcome(SUCCESS) & all_not_null("provider_id"),
        struct(*EVENT_ORDER, *group_columns),
    )
    latencies = (
        events.filter(all_not_null("thread_id", "created_at"))
        .groupBy("thread_id")
        .agg(F.min("created_at").alias("started_at"), F.min(completion).alias("finish"))
        .select("started_at", "finish.*")
        .withColumn("latency", elapsed("started_at", "created_at", MILLISECOND))
    )
    percentile_levels = {"p50_ms": 50, "p95_ms": 95, "max_ms": 100}
    percentiles = compute_exact_percentiles(
        latencies, group_columns, "latency", percentile_levels
    )
    return percentiles.withColumnRenamed("size", "threads")


def hidden_obstacles(events: DataFrame) -> DataFrame:
    """Count successes preceded by a login prompt, captcha, failure or block, per provider."""

    def outcome_timestamp(outcome: Outcome) -> Column:
        return when(has_outcome(outcome), col("created_at"))

    completed_at = col("completion.created_at")
    preceded_by = {
        name: (col(name) < completed_at).eqNullSafe(True)
        for name in _INTERMEDIATE_OUTCOMES
    }
    is_completion = has_outcome(SUCCESS) & all_not_null("provider_id")
    return (
        events.filter(all_not_null("thread_id") & has_outcome(*OUTCOMES))
        .groupBy("thread_id")
        .agg(
            winning_event(["provider_id"], among=is_completion).alias("completion"),
            *(
                F.min(outcome_timestamp(outcome)).alias(name)
                for name, outcome in _INTERMEDIATE_OUTCOMES.items()
            ),
            F.max(outcome_timestamp(FAILED)).alias("last_failure_at"),
        )
        .filter(all_not_null("completion"))
        .groupBy("completion.provider_id")
        .agg(
            count("*").alias("successes"),
            count_if(~reduce(or_, preceded_by.values())).alias("clean"),
            *(
                count_if(condition).alias(name)
                for name, condition in preceded_by.items()
            ),
            count_if(col("last_failure_at") > completed_at).alias("failed_later"),
        )
    )


def unresolved_attempts(
    events: DataFrame, as_of: datetime, grace_period: timedelta = HOUR
) -> DataFrame:
    """Return attempts that have no outcome and have been inactive for at least ``grace_period``."""
    stale_attempts = materialize(
        attempts(events, "provider_id", "account_id", "status", "created_at")
        .filter(~has_outcome(*OUTCOMES))
        .filter(
            isnull("created_at")
            | (col("created_at") <= timestamp_literal(as_of - grace_period))
        )
        .withColumn(
            "silent_minutes", elapsed("created_at", timestamp_literal(as_of), MINUTE)
        )
    )
    stale_events = events.select("thread_id", "event_id").join(
        stale_attempts, "thread_id", "left_semi"
    )
    event_counts = stale_events.groupBy("thread_id").agg(
        count_distinct("event_id").alias("event_count")
    )
    return stale_attempts.join(event_counts, "thread_id")
