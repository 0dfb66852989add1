"""Attempt outcome rates per account, provider name, day and initiator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, count, count_if, desc_nulls_last

from fetchlens.functions.numbers import percentage
from fetchlens.functions.outcomes import (
    BLOCKED,
    CAPTCHA,
    FAILED,
    LOGIN,
    SUCCESS,
    has_outcome,
)
from fetchlens.functions.times import truncate_to_date
from fetchlens.report.threads import final_threads

DAILY_GROUP_KEY = ("account_id", "provider_name", "attempt_date", "initiator")
RATED_OUTCOMES = (LOGIN, SUCCESS, CAPTCHA, FAILED, BLOCKED)
# Columns of each deduplicated thread that are needed to compute the rates.
RATE_INPUT_COLUMNS = (
    "account_id",
    "provider_name",
    "created_at",
    "initiator",
    "status",
)
RANKING_COLUMNS = (SUCCESS.pct_column, FAILED.pct_column, "attempts")


def with_attempt_date(threads: DataFrame) -> DataFrame:
    return threads.withColumn("attempt_date", truncate_to_date("created_at"))


def rate_aggregates() -> list[Column]:
    """Return aggregate expressions for ``attempts`` and each outcome percentage.

    A null ``thread_id`` is excluded from ``attempts``, but its status counts in the numerators.
    A status that maps to no outcome counts only as an attempt. As a result, the five percentages
    may not sum to 100.
    """
    attempts = count("thread_id")
    pct_cols = [
        percentage(count_if(has_outcome(outcome)), attempts).alias(outcome.pct_column)
        for outcome in RATED_OUTCOMES
    ]
    return [attempts.alias("attempts"), *pct_cols]


def compute_outcome_rates(threads: DataFrame) -> DataFrame:
    """Aggregate deduplicated threads into one row of :func:`rate_aggregates` per daily group."""
    return with_attempt_date(threads).groupBy(*DAILY_GROUP_KEY).agg(*rate_aggregates())


def compute_daily_outcome_rates(events: DataFrame) -> DataFrame:
    """Deduplicate the event log by thread and apply :func:`compute_outcome_rates`."""
    return compute_outcome_rates(final_threads(events, *RATE_INPUT_COLUMNS))


def daily_sort_order() -> list[Column]:
    """Return the dashboard's sort order for daily groups, with the group key as tiebreaker."""
    return [
        *map(desc_nulls_last, RANKING_COLUMNS),
        *map(asc_nulls_first, DAILY_GROUP_KEY),
    ]
