"""Audit dashboard metrics for rounding error, row cap bias and restatements."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc_nulls_last,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fetchlens.functions.numbers import (
    count_from_percentage,
    int_div,
    total,
    sum_columns,
)
from fetchlens.functions.outcomes import OUTCOMES, SUCCESS, Outcome, has_outcome
from fetchlens.functions.times import truncate_to_date, week_of
from fetchlens.report import rates
from fetchlens.report.threads import final_threads, all_not_null, winning_event

ROW_CAPS = (100, 1_000, 10_000, 100_000)


def _reconstructed_count(outcome: Outcome) -> Column:
    return zeroifnull(count_from_percentage(col(outcome.pct_column), col("attempts")))


def payload_reconciliation(events: DataFrame) -> DataFrame:
    """Compare actual counts with those derived from rounded percentages, per day and outcome."""
    true_counts = [
        count_if(all_not_null("thread_id") & has_outcome(outcome)).alias(
            outcome.count_column
        )
        for outcome in OUTCOMES
    ]
    comparisons = [
        struct(
            lit(outcome.name).alias("outcome"),
            F.sum(outcome.count_column).alias("true_count"),
            F.sum(_reconstructed_count(outcome)).alias("rebuilt_count"),
            count_if(_reconstructed_count(outcome) != col(outcome.count_column)).alias(
                "groups_off"
            ),
        )
        for outcome in OUTCOMES
    ]
    return (
        rates.with_attempt_date(final_threads(events, *rates.RATE_INPUT_COLUMNS))
        .groupBy(*rates.DAILY_GROUP_KEY)
        .agg(*rates.rate_aggregates(), *true_counts)
        .groupBy("attempt_date")
        .agg(array(*comparisons).alias("comparisons"))
        .select("attempt_date", inline("comparisons"))
    )


def row_cap_bias(daily_rates: DataFrame, caps: Sequence[int] = ROW_CAPS) -> DataFrame:
    """Compute the overall success rate when the daily rows, ranked best first, are cut at each cap.

    Groups with equal rates and attempts are interchangeable, so they are aggregated into tiers.
    Only the top ``max(caps)`` tiers are ranked; the uncapped totals still cover every tier.
    """
    sort_order = [desc_nulls_last(name) for name in rates.RANKING_COLUMNS]
    tiers = daily_rates.groupBy(*rates.RANKING_COLUMNS).agg(count("*").alias("rows"))
    rows = col("rows")
    attempts = col("attempts")
    successes = _reconstructed_count(SUCCESS)

    def aggregate_totals(row_count: Column) -> Column:
        return struct(
            total(row_count).alias("rows"),
            total(row_count * attempts).alias("attempts"),
            total(row_count * successes).alias("successes"),
        )

    def success_pct(name: str) -> Column:
        pct = try_divide(col(f"{name}.successes") * 100.0, col(f"{name}.attempts"))
        return zeroifnull(pct)

    def aggregate_with_cap(cap: int) -> Column:
        remaining_capacity = greatest(cap - col("rows_before"), lit(0))
        capped_totals = aggregate_totals(least(rows, remaining_capacity))
        return struct(
            lit(cap).cast("long").alias("row_cap"), capped_totals.alias("kept")
        )

    cumulative_window = Window.partitionBy(lit(0)).orderBy(*sort_order)
    return (
        tiers.orderBy(*sort_order)
        .limit(max(caps))
        .withColumn("rows_before", F.sum(rows).over(cumulative_window) - rows)
        .agg(array(*map(aggregate_with_cap, caps)).alias("caps"))
        .withColumn("whole", tiers.agg(aggregate_totals(rows)).scalar())
        .select("whole", inline("caps"))
        .select(
            "row_cap",
            col("kept.rows").alias("kept_rows"),
            (col("whole.rows") - col("kept.rows")).alias("dropped_rows"),
            col("kept.attempts").alias("kept_attempts"),
            col("kept.successes").alias("kept_successes"),
            success_pct("kept").alias("capped_pct"),
            success_pct("whole").alias("full_pct"),
        )
    )


def report_history(events: DataFrame, first_build: date, last_build: date) -> DataFrame:
    """Return point-in-time weekly totals for each weekly build, alongside the current totals.

    The log is scanned once for all builds. A thread's winning event only changes at a build that
    includes a new event, so each is counted once, with the range of builds for which it is valid.
    """
    num_builds = (last_build - first_build).days // 7 + 1
    days_since_first_build = datediff(truncate_to_date("loaded_at"), lit(first_build))
    # Builds are zero-indexed. Index ``num_builds`` is the current state, which includes all events.
    next_build = least(int_div(days_since_first_build, 7) + 1, lit(num_builds))
    known_from = when(days_since_first_build < 0, 0).otherwise(next_build)
    thread_window = Window.partitionBy("thread_id").orderBy("known_from")
    counts_by_build_range = (
        events.filter(all_not_null("thread_id", "provider_id"))
        .groupBy("thread_id", known_from.cast("int").alias("known_from"))
        .agg(winning_event().alias("newcomer"))
        .select(
            "known_from",
            (lead("known_from", default=num_builds + 1).over(thread_window) - 1).alias(
                "known_to"
            ),
            F.max("newcomer").over(thread_window).alias("winner"),
        )
        .filter(all_not_null("winner.created_at"))
        .groupBy(
            "known_from", "known_to", week_of("winner.created_at").alias("week_start")
        )
        .agg(
            count("*").alias("attempts"),
            count_if("winner.completed").alias("successes"),
        )
    )
    is_current = col("build") == num_builds

    def current_total(name: str) -> Column:
        value = F.max(when(is_current, col(name))).over(
            Window.partitionBy("week_start")
        )
        return coalesce(value, lit(0)).alias(f"final_{name}")

    return (
        counts_by_build_range.withColumn(
            "build", explode(sequence("known_from", "known_to"))
        )
        .groupBy("build", "week_start")
        .agg(*sum_columns("attempts", "successes"))
        .select("*", current_total("attempts"), current_total("successes"))
        .filter(~is_current)
        .withColumn("build", date_add(lit(first_build), col("build") * 7))
        .withColumnRenamed("build", "report_date")
    )
