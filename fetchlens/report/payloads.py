"""Build the dashboard's compact daily and session payloads and compute their totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from fetchlens.functions.numbers import (
    count_from_percentage,
    round_binary_to_tenth,
    total,
    sum_columns,
)
from fetchlens.functions.outcomes import OUTCOMES
from fetchlens.report.rates import daily_sort_order
from fetchlens.report.segments import with_segment
from fetchlens.report.sessions import session_sort_order
from fetchlens.sources.schemas import DATE, DOUBLE, BOOLEAN, LONG, STRING, build_schema

# Map the dashboard's short keys to source column names.
DAILY_DIMENSIONS = {
    "aid": "account_id",
    "pn": "provider_name",
    "dt": "attempt_date",
    "ini": "initiator",
}
SESSION_DIMENSIONS = {"uid": "user_id", "aid": "account_id", "pn": "provider_name"}
SESSION_MEASURES = {
    "avg": "avg_hours",
    "p50": "p50_hours",
    "min": "min_hours",
    "max": "max_hours",
    "avg_attempts": "avg_fetch_attempts",
    "avg_successes": "avg_successful_fetches",
}
DAILY_COUNT_COLUMNS = ("a", *(outcome.payload_key for outcome in OUTCOMES))

DAILY_PAYLOAD_SCHEMA = build_schema(
    aid=STRING,
    pn=STRING,
    dt=DATE,
    ini=STRING,
    **dict.fromkeys(DAILY_COUNT_COLUMNS, LONG),
    seg=STRING,
)
SESSION_PAYLOAD_SCHEMA = build_schema(
    **dict.fromkeys(SESSION_DIMENSIONS, STRING),
    n=LONG,
    active=BOOLEAN,
    **dict.fromkeys(SESSION_MEASURES, DOUBLE),
    seg=STRING,
)


def daily_payload_columns() -> list[Column]:
    """Return payload columns for segmented rates, deriving counts from the rounded percentages."""
    attempts = col("attempts")
    counts = [
        count_from_percentage(col(outcome.pct_column), attempts).alias(
            outcome.payload_key
        )
        for outcome in OUTCOMES
    ]
    dimensions = [col(name).alias(key) for key, name in DAILY_DIMENSIONS.items()]
    return [*dimensions, attempts.alias("a"), *counts, col("seg")]


def session_payload_columns() -> list[Column]:
    """Return payload columns for segmented session statistics."""
    return [
        *(col(name).alias(key) for key, name in SESSION_DIMENSIONS.items()),
        col("sessions").alias("n"),
        (col("active_sessions") > 0).alias("active"),
        *(
            round_binary_to_tenth(col(name)).alias(key)
            for key, name in SESSION_MEASURES.items()
        ),
        col("seg"),
    ]


def build_daily_payload(rates: DataFrame, rules: DataFrame) -> DataFrame:
    """Convert daily outcome rates to dashboard counts, sorted by descending success rate."""
    return (
        with_segment(rates, rules)
        .orderBy(*daily_sort_order())
        .select(*daily_payload_columns())
    )


def build_session_payload(stats: DataFrame, rules: DataFrame) -> DataFrame:
    """Convert session statistics to the payload schema, sorted by descending session count."""
    return (
        with_segment(stats, rules)
        .orderBy(*session_sort_order())
        .select(*session_payload_columns())
    )


def overall_success_pct(successes: Column, attempts: Column) -> Column:
    """Return the attempt-weighted success percentage to one decimal, or 0 with no attempts."""
    return coalesce(
        round_binary_to_tenth(try_divide(successes, attempts) * 100), lit(0.0)
    )


def _daily_total_aggregates() -> list[Column]:
    row_count = count("*").alias("daily_rows")
    return [row_count, total("a").alias("attempts"), total("s").alias("successes")]


def compute_overall_summary(daily_payload: DataFrame) -> DataFrame:
    """Return one row with the daily payload's row count, attempts, successes and success rate."""
    success_pct = overall_success_pct(col("successes"), col("attempts"))
    return daily_payload.agg(*_daily_total_aggregates()).withColumn(
        "success_pct", success_pct
    )


def compute_segment_totals(daily_payload: DataFrame) -> DataFrame:
    """Sum attempts for each segment in the daily payload."""
    return daily_payload.groupBy("seg").agg(total("a").alias("attempts"))


def build_run_summary(
    daily_payload: DataFrame, session_payload: DataFrame
) -> DataFrame:
    """Union the overall summary, including the session row count, with the segment totals."""
    overall = compute_overall_summary(daily_payload).select(
        lit("all").alias("scope"),
        lit(None).cast("string").alias("seg"),
        "daily_rows",
        session_payload.agg(count("*")).scalar().alias("session_rows"),
        "attempts",
        "successes",
        "success_pct",
    )
    segment_totals = compute_segment_totals(daily_payload).withColumn(
        "scope", lit("segment")
    )
    return overall.unionByName(segment_totals, allowMissingColumns=True)


def compute_payload_totals_by_segment(
    daily_payload: DataFrame, session_payload: DataFrame
) -> DataFrame:
    """Return one row of daily and session totals for each segment present in either payload."""
    session_totals = session_payload.groupBy("seg").agg(
        count("*").alias("session_rows"),
        total("n").alias("sessions"),
        count_if("active").alias("active_rows"),
    )
    daily_totals = daily_payload.groupBy("seg").agg(*_daily_total_aggregates())
    combined = daily_totals.unionByName(session_totals, allowMissingColumns=True)
    return combined.groupBy("seg").agg(*sum_columns(*combined.columns[1:]))
