"""Account-level success metrics, cohort retention and active user counts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lead,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fetchlens.functions.numbers import int_div, sum_columns
from fetchlens.functions.outcomes import SUCCESS, has_outcome, outcome_counts
from fetchlens.functions.times import explode_date_range, week_of
from fetchlens.operators.joins import null_safe_join
from fetchlens.report.segments import with_segment
from fetchlens.report.sessions import build_sessions
from fetchlens.report.threads import (
    attempts,
    get_rate_and_session_winners,
    get_dated_attempts,
    all_not_null,
)
from fetchlens.sources.scratch import materialize

ACTIVITY_WINDOW_DAYS = (1, 7, 28)


def _add_provider_totals(counts: DataFrame) -> DataFrame:
    """Add the provider's total attempts and successes to each row."""
    provider_totals = counts.groupBy("provider_id").agg(
        F.sum("attempts").alias("provider_attempts"),
        F.sum("successes").alias("provider_successes"),
    )
    return null_safe_join(counts, provider_totals, ["provider_id"])


def account_scorecard(
    events: DataFrame, rules: DataFrame, as_of: datetime
) -> DataFrame:
    """Return usage, active sessions, and actual versus expected successes for each account.

    Expected successes are based on the overall success rate of each provider the account uses.
    """
    success_time = when(has_outcome(SUCCESS), col("created_at"))
    winning_events = materialize(get_rate_and_session_winners(events))
    usage = (
        winning_events.filter(col("wins_rates") & all_not_null("thread_id"))
        .groupBy("account_id", "provider_id", "user_id")
        .agg(*outcome_counts(SUCCESS), F.max(success_time).alias("last_success_at"))
    )
    provider_success_rate = col("provider_successes") / col("provider_attempts")
    account_metrics = (
        _add_provider_totals(usage)
        .filter(all_not_null("account_id"))
        .groupBy("account_id")
        .agg(
            *sum_columns("attempts", "successes"),
            count_distinct("user_id").alias("users"),
            count_distinct("provider_id").alias("providers"),
            F.max("last_success_at").alias("last_success_at"),
            F.sum(col("attempts") * provider_success_rate).alias("expected_successes"),
        )
    )
    session_counts = (
        build_sessions(winning_events.filter("wins_sessions"), as_of)
        .groupBy("account_id")
        .agg(count_if("is_active").alias("active_sessions"))
    )
    scorecard = account_metrics.join(session_counts, "account_id", "left").fillna(
        {"active_sessions": 0}
    )
    return with_segment(scorecard, rules).select(
        "account_id", "seg", *scorecard.columns[1:]
    )


def worst_providers_per_account(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each account's ``top_n`` providers by number of unsuccessful attempts.

    For comparison, each row includes the provider's success rate across all other accounts.
    """
    account_provider_counts = (
        attempts(events, "account_id", "provider_id", "status")
        .filter(all_not_null("account_id"))
        .groupBy("account_id", "provider_id")
        .agg(*outcome_counts(SUCCESS))
    )
    rank_window = Window.partitionBy("account_id").orderBy(
        desc("unsuccessful"), "provider_id"
    )
    other_accounts_rate = try_divide(
        col("provider_successes") - col("successes"),
        col("provider_attempts") - col("attempts"),
    )
    return (
        _add_provider_totals(account_provider_counts)
        .withColumn("unsuccessful", col("attempts") - col("successes"))
        .filter(col("unsuccessful") > 0)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "account_id",
            "place",
            "provider_id",
            "attempts",
            "unsuccessful",
            other_accounts_rate.alias("others_success_rate"),
        )
    )


def account_cohort_retention(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute weekly account retention for cohorts defined by segment and week of first success.

    An account counts as active in any week in which it has a successful attempt.
    """

    def weeks_since_cohort(week_col: str) -> Column:
        return int_div(datediff(week_col, "cohort_week"), 7).cast("int")

    account_weeks = (
        get_dated_attempts(events, "account_id", "status")
        .filter(has_outcome(SUCCESS) & all_not_null("account_id"))
        .groupBy("account_id")
        .agg(collect_set(week_of("created_at")).alias("weeks"))
    )
    cohort_keys = ("seg", "cohort_week")
    activity = materialize(
        with_segment(account_weeks, rules)
        .select(
            "seg",
            array_min("weeks").alias("cohort_week"),
            explode("weeks").alias("week"),
        )
        .groupBy(*cohort_keys, "week")
        .count()
    )
    retention_curve = map_from_entries(
        collect_list(struct(weeks_since_cohort("week"), "count"))
    )
    return (
        activity.groupBy(*cohort_keys)
        .agg(retention_curve.alias("curve"))
        .withColumn("last_week", activity.agg(F.max("week")).scalar())
        .withColumn(
            "weeks_later", explode(sequence(lit(0), weeks_since_cohort("last_week")))
        )
        .select(
            *cohort_keys,
            "weeks_later",
            col("curve")[0].alias("cohort_accounts"),
            zeroifnull(col("curve")[col("weeks_later")]).alias("active_accounts"),
        )
        .withColumn("retention", col("active_accounts") / col("cohort_accounts"))
    )


def active_users_rolling(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Count exact distinct users over trailing 1, 7 and 28-day windows, per segment and day.

    To avoid exploding every user-day into 28 windows, each one counts only until the user's next
    active day. User-days can then be pre-aggregated by that duration before they are exploded.
    """
    attempts_with_user = get_dated_attempts(events, "account_id", "user_id").filter(
        all_not_null("user_id")
    )
    max_window_days = max(ACTIVITY_WINDOW_DAYS)
    user_window = Window.partitionBy("seg", "user_id").orderBy("attempt_date")
    days_to_next = datediff(lead("attempt_date").over(user_window), "attempt_date")
    user_days = (
        with_segment(attempts_with_user, rules)
        .select("seg", "user_id", "attempt_date")
        .distinct()
    )
    duration_counts = materialize(
        user_days.withColumn("latest_for", least(days_to_next, lit(max_window_days)))
        .groupBy("seg", "attempt_date", "latest_for")
        .count()
    )
    user_aggs = {
        f"users_{days}d": F.sum(when(col("age") < days, col("count")))
        for days in ACTIVITY_WINDOW_DAYS
    }
    active_users = (
        duration_counts.withColumn(
            "age", explode(sequence(lit(0), col("latest_for") - 1))
        )
        .groupBy("seg", date_add("attempt_date", col("age")).alias("attempt_date"))
        .agg(*(expr.alias(name) for name, expr in user_aggs.items()))
    )
    date_bounds = struct(
        F.min("attempt_date").alias("first"), F.max("attempt_date").alias("last")
    )
    date_spine = (
        duration_counts.select("seg")
        .distinct()
        .withColumn("bounds", duration_counts.agg(date_bounds).scalar())
        .select(
            "seg",
            explode_date_range("bounds.first", "bounds.last").alias("attempt_date"),
        )
    )
    return null_safe_join(
        date_spine, active_users, ["seg", "attempt_date"], "left"
    ).fillna(0, list(user_aggs))
