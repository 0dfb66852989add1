"""Daily anomaly scores for each account, relative to its own rolling baseline.

Each day has four signals: its volume, and the divergence of its hour, provider and outcome
distributions from those of the previous four weeks. Each signal is converted to a z-score over the
same window, so a volatile account needs a larger change to be flagged than a stable one.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    greatest,
    hour,
    lead,
    lit,
    log,
    sqrt,
    struct,
    weekday,
    when,
    zeroifnull,
)

from fetchlens.analytics.providers import calendar_window
from fetchlens.functions.numbers import int_div
from fetchlens.functions.outcomes import outcome_name
from fetchlens.functions.times import explode_date_range
from fetchlens.report.threads import get_dated_attempts, all_not_null

BASELINE_DAYS = 28
MIN_COMPARABLE_DAYS = 4
HOURS_PER_BUCKET = 4
FACETS = ("hours", "providers", "outcomes")
_ACCOUNT_DAY_KEY = ("account_id", "attempt_date")
# Additive smoothing, so that values absent from the account's baseline have a nonzero count.
_UNSEEN_PSEUDOCOUNT = 0.5


def _aggregate_account_days(events: DataFrame) -> DataFrame:
    """Count attempts per active account-day, and sum ``n * ln(n / baseline n)`` for each facet."""
    facet_exprs = {
        "hours": int_div(hour("created_at"), HOURS_PER_BUCKET).cast("string"),
        "providers": col("provider_id"),
        "outcomes": outcome_name(),
    }
    baseline_window = calendar_window("account_id", "facet", "value").rangeBetween(
        -BASELINE_DAYS, -1
    )
    count = col("count")
    term = count * log(
        count / (zeroifnull(F.sum(count).over(baseline_window)) + _UNSEEN_PSEUDOCOUNT)
    )

    def sum_for_facet(facet: str, column: str) -> Column:
        return F.sum(when(col("facet") == facet, col(column)))

    return (
        get_dated_attempts(events, "account_id", "provider_id", "status")
        .filter(all_not_null("account_id"))
        .withColumns(facet_exprs)
        .unpivot(list(_ACCOUNT_DAY_KEY), list(FACETS), "facet", "value")
        .groupBy(*_ACCOUNT_DAY_KEY, "facet", "value")
        .count()
        .withColumn("term", term)
        .groupBy(*_ACCOUNT_DAY_KEY)
        .agg(
            sum_for_facet(FACETS[0], "count").alias("attempts"),
            *(sum_for_facet(facet, "term").alias(facet) for facet in FACETS),
        )
    )


def _compute_signals(account_days: DataFrame, last_day: date) -> DataFrame:
    """Fill date gaps after each account's first day and compute variance-stabilized signals.

    The signals are ``2 * sqrt(attempts)`` and the square root of each facet's G statistic. Their
    sampling noise has a standard deviation of about 1.
    """
    account_window = calendar_window("account_id")
    end_date = greatest("attempt_date", lit(last_day))
    fill_until = coalesce(
        date_sub(lead("attempt_date").over(account_window), 1), end_date
    )
    is_active = col("attempt_date") == col("active_date")
    attempts = col("attempts")
    baseline_attempts = F.sum(attempts).over(
        account_window.rangeBetween(-BASELINE_DAYS, -1)
    )

    def divergence(facet: str) -> Column:
        g_statistic = 2 * (
            col(facet) + attempts * log((baseline_attempts + 1) / attempts)
        )
        return when(
            is_active & (baseline_attempts > 0), sqrt(greatest(g_statistic, lit(0)))
        )

    return (
        account_days.withColumns(
            {"active_date": col("attempt_date"), "until": fill_until}
        )
        .withColumn("attempt_date", explode_date_range("active_date", "until"))
        .withColumn("attempts", when(is_active, attempts).otherwise(0))
        .withColumns(
            {
                "volume": 2 * sqrt(attempts),
                **{name: divergence(name) for name in FACETS},
            }
        )
    )


def score_account_anomalies(events: DataFrame, last_day: date) -> DataFrame:
    """Return each account-day's signal scores, top ``anomaly_score`` and ``main_reason``.

    Each account's date range runs from its first attempt through at least ``last_day``, so ongoing
    outages are also scored.

    A negative ``volume_score`` indicates unusually low volume. Weekdays and weekends have separate
    baselines. Scores are null until the baseline contains enough days.
    """
    baseline_window = calendar_window("account_id", "is_weekend").rangeBetween(
        -BASELINE_DAYS, -1
    )

    def z_score(signal: str) -> Column:
        stddev = greatest(F.stddev(signal).over(baseline_window), lit(1.0))
        has_baseline = F.count(signal).over(baseline_window) >= MIN_COMPARABLE_DAYS
        return when(
            has_baseline, (col(signal) - avg(signal).over(baseline_window)) / stddev
        )

    def build_finding(signal: str) -> Column:
        score = col(f"{signal}_score")
        magnitude = F.abs(score) if signal == "volume" else greatest(score, lit(0.0))
        finding = struct(
            magnitude.alias("anomaly_score"), lit(signal).alias("main_reason")
        )
        return when(score.isNotNull(), finding)

    signals = ("volume", *FACETS)
    scores = {f"{signal}_score": z_score(signal) for signal in signals}
    return (
        _compute_signals(_aggregate_account_days(events), last_day)
        .withColumn("is_weekend", weekday("attempt_date") >= 5)
        .withColumns(scores)
        .withColumn("finding", greatest(*map(build_finding, signals)))
        .select(*_ACCOUNT_DAY_KEY, "attempts", *scores, "finding.*")
    )
