"""Retries, failure streaks and current health for each connection (a user-provider pair)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from fetchlens.functions.numbers import total, sum_columns
from fetchlens.functions.outcomes import LOGIN, ERROR_OUTCOMES, SUCCESS, has_outcome
from fetchlens.functions.times import DAY, HOUR, elapsed
from fetchlens.operators.sequences import aggregate_spans, with_preceding_max, with_next
from fetchlens.operators.slicing import EVENT_ORDER, SLICE_COLUMN, SkewSlicer
from fetchlens.report.threads import (
    CONNECTION_KEY,
    attempts,
    all_not_null,
    session_threads,
)

_ATTEMPT_COLUMNS = (*CONNECTION_KEY, *EVENT_ORDER, "status")


def user_attempts(events: DataFrame) -> DataFrame:
    """Return attempts whose winning event has a non-null ``user_id`` and ``created_at``."""
    return attempts(events, *_ATTEMPT_COLUMNS).filter(
        all_not_null("user_id", "created_at")
    )


def _sliced_user_attempts(events: DataFrame) -> DataFrame:
    return SkewSlicer(events).cut(user_attempts(events), CONNECTION_KEY)


def _session_attempts(events: DataFrame, *extra_cols: str) -> DataFrame:
    winning_events = session_threads(
        events.filter(all_not_null("thread_id")), *_ATTEMPT_COLUMNS, *extra_cols
    )
    return winning_events.filter(all_not_null("created_at"))


def retry_success_by_wait(events: DataFrame) -> DataFrame:
    """Count errors and successful retries by provider, error status and retry delay bucket."""
    retry_delay = col("next.created_at") - col("created_at")
    delay_bucket = (
        when(retry_delay.isNull(), "never")
        .when(retry_delay < HOUR, "under_hour")
        .when(retry_delay < DAY, "under_day")
        .otherwise("longer")
    )
    return (
        with_next(
            _sliced_user_attempts(events), CONNECTION_KEY, ["created_at", "status"]
        )
        .filter(has_outcome(*ERROR_OUTCOMES))
        .groupBy("provider_id", "status", delay_bucket.alias("wait_band"))
        .agg(
            count("*").alias("setbacks"),
            count_if(has_outcome(SUCCESS, status="next.status")).alias(
                "retry_successes"
            ),
        )
    )


def failure_streaks(events: DataFrame, min_attempts: int = 3) -> DataFrame:
    """Find each connection's streaks of unsuccessful attempts and their recovery times, if any."""
    sort_key = struct(*EVENT_ORDER)
    is_success = has_outcome(SUCCESS)
    aggregations = {
        "first": (F.min, when(~is_success, sort_key)),
        "last_at": (F.max, when(~is_success, col("created_at"))),
        "attempts": (F.sum, (~is_success).cast("long")),
    }
    return (
        aggregate_spans(
            _sliced_user_attempts(events),
            CONNECTION_KEY,
            sort_key,
            is_success,
            aggregations,
        )
        .filter(col("attempts") >= min_attempts)
        .select(
            col("first.event_id").alias("first_event_id"),
            *CONNECTION_KEY,
            col("first.created_at").alias("started_at"),
            "last_at",
            "attempts",
            col("end.created_at").alias("recovered_at"),
        )
    )


def outcomes_by_login_age(events: DataFrame) -> DataFrame:
    """Count attempts, successes and login prompts by provider and login age.

    Login age is the number of whole days since the connection's previous login prompt.
    """
    count_exprs = {
        "attempts": lit(1),
        "successes": has_outcome(SUCCESS).cast("int"),
        "prompts": has_outcome(LOGIN).cast("int"),
    }
    sliced_attempts = SkewSlicer(events).cut_between_instants(
        _session_attempts(events).withColumns(count_exprs),
        CONNECTION_KEY,
        dict.fromkeys(count_exprs, F.sum),
    )
    prompt_time = when(col("prompts") > 0, col("created_at"))
    age_days = elapsed("prompted_at", "created_at", DAY).cast("int")
    return (
        with_preceding_max(sliced_attempts, CONNECTION_KEY, "prompted_at", prompt_time)
        .groupBy("provider_id", age_days.alias("age_days"))
        .agg(*sum_columns(*count_exprs))
    )


def connection_health(events: DataFrame) -> DataFrame:
    """Classify each connection as ``healthy``, ``failing`` or ``needs_login``.

    Each time slice is aggregated independently, counting the attempts after its own last success.
    ``attempts_since_success`` sums those counts over the slices that end after the connection's
    overall last success.
    """
    event_time = col("created_at")
    success_at = col("last_success_at")
    prompt_at = col("last_prompt_at")
    latest_exprs = {
        "latest": struct(*EVENT_ORDER, "status", "account_id"),
        "last_success_at": when(has_outcome(SUCCESS), event_time),
        "last_prompt_at": when(has_outcome(LOGIN), event_time),
    }
    max_aggs = [F.max(name).alias(name) for name in latest_exprs]
    annotated_attempts = _session_attempts(events, "account_id").withColumns(
        latest_exprs | {"attempts": lit(1)}
    )
    is_trailing = success_at.isNull() | (event_time > success_at)
    slice_window = Window.partitionBy(*CONNECTION_KEY, SLICE_COLUMN)
    merge_funcs = dict.fromkeys(latest_exprs, F.max) | {"attempts": F.sum}
    slice_summaries = (
        SkewSlicer(events)
        .cut_between_instants(annotated_attempts, CONNECTION_KEY, merge_funcs)
        .withColumn("last_success_at", F.max(success_at).over(slice_window))
        .groupBy(*CONNECTION_KEY, SLICE_COLUMN)
        .agg(*max_aggs, total(when(is_trailing, col("attempts"))).alias("trailing"))
    )
    ends_after_success = success_at.isNull() | (col("latest.created_at") > success_at)
    attempts_since_success = total(when(ends_after_success, col("trailing")))
    health = (
        when(prompt_at >= coalesce(success_at, prompt_at), "needs_login")
        .when(has_outcome(SUCCESS, status="latest.status"), "healthy")
        .otherwise("failing")
    )
    connection_window = Window.partitionBy(*CONNECTION_KEY)
    return (
        slice_summaries.withColumn(
            "last_success_at", F.max(success_at).over(connection_window)
        )
        .groupBy(*CONNECTION_KEY)
        .agg(*max_aggs, attempts_since_success.alias("attempts_since_success"))
        .select(
            *CONNECTION_KEY,
            "latest.account_id",
            col("latest.created_at").alias("last_attempt_at"),
            col("latest.status").alias("last_status"),
            success_at,
            prompt_at,
            "attempts_since_success",
            health.alias("health"),
        )
    )
