"""Root cause analysis of success rate drops: provider contributions and high-error slices."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    grouping,
    lit,
    struct,
    try_divide,
    when,
)

from fetchlens.functions.numbers import exact_product, sum_columns
from fetchlens.functions.outcomes import (
    ERROR_OUTCOMES,
    SUCCESS,
    has_outcome,
    outcome_counts,
)
from fetchlens.functions.times import truncate_to_date, week_of
from fetchlens.operators.joins import null_safe_join
from fetchlens.report.threads import attempts, get_dated_attempts
from fetchlens.sources.scratch import materialize

SLICE_DIMENSIONS = ("provider_id", "account_id", "initiator", "attempt_date")
SLICE_MAX_CONDITIONS = 3
SLICE_MIN_ATTEMPTS = 20
SLICE_MIN_LIFT = 2


def weekly_success_drivers(events: DataFrame) -> DataFrame:
    """Decompose the week-over-week change in success rate into rate and mix effects per provider.

    ``rate_effect`` comes from a change in the provider's own success rate, ``mix_effect`` from a
    change in its share of attempts. A week's effects sum to the overall change.
    """
    count_columns = ("attempts", "successes")
    weekly_counts = (
        get_dated_attempts(events, "provider_id", "status")
        .groupBy(week_of("created_at").alias("week_start"), "provider_id")
        .agg(*outcome_counts(SUCCESS))
    )
    prior_names = {name: f"prior_{name}" for name in count_columns}
    prior_counts = weekly_counts.withColumnsRenamed(prior_names).withColumn(
        "week_start", date_add("week_start", 7)
    )
    week_over_week = (
        weekly_counts.unionByName(prior_counts, allowMissingColumns=True)
        .groupBy("week_start", "provider_id")
        .agg(*sum_columns(*count_columns, *prior_names.values()))
    )
    weekly_volumes = (
        week_over_week.groupBy("week_start")
        .agg(
            F.sum("attempts").alias("volume"),
            F.sum("prior_attempts").alias("prior_volume"),
        )
        .filter((col("volume") > 0) & (col("prior_volume") > 0))
    )
    weight = col("attempts") / col("volume")
    prior_weight = col("prior_attempts") / col("prior_volume")
    observed_rate = try_divide("successes", "attempts")
    observed_prior_rate = try_divide("prior_successes", "prior_attempts")
    rate = coalesce(observed_rate, observed_prior_rate)
    prior_rate = coalesce(observed_prior_rate, observed_rate)
    return null_safe_join(week_over_week, weekly_volumes, ["week_start"]).select(
        "week_start",
        "provider_id",
        "attempts",
        "prior_attempts",
        ((rate - prior_rate) * (weight + prior_weight) / 2).alias("rate_effect"),
        ((weight - prior_weight) * (rate + prior_rate) / 2).alias("mix_effect"),
    )


def _dimension_subsets(max_size: int) -> list[tuple[str, ...]]:
    return [
        subset
        for size in range(max_size)
        for subset in combinations(SLICE_DIMENSIONS, size + 1)
    ]


def failure_slices(events: DataFrame) -> DataFrame:
    """Find the most general slices of attempts with at least twice the overall error rate.

    A slice filters on one to three of provider, account, initiator and day. It is omitted if a
    parent slice, defined by a subset of its conditions, also qualifies.
    """
    base_counts = (
        attempts(
            events, "provider_id", "account_id", "initiator", "created_at", "status"
        )
        .withColumn("attempt_date", truncate_to_date("created_at"))
        .groupBy(*SLICE_DIMENSIONS)
        .agg(
            count("*").alias("attempts"),
            count_if(has_outcome(*ERROR_OUTCOMES)).alias("troubled"),
        )
    )
    num_grouped = sum(1 - grouping(name) for name in SLICE_DIMENSIONS)
    num_non_null = sum(col(name).isNotNull().cast("int") for name in SLICE_DIMENSIONS)
    slice_attempts = col("attempts")
    slice_errors = col("troubled")
    total_attempts = col("overall.attempts")
    total_errors = col("overall.troubled")
    high_lift_slices = materialize(
        base_counts.groupingSets(
            _dimension_subsets(SLICE_MAX_CONDITIONS), *SLICE_DIMENSIONS
        )
        .agg(num_grouped.alias("conditions"), *sum_columns("attempts", "troubled"))
        .filter(
            (col("conditions") == num_non_null)
            & (slice_attempts >= SLICE_MIN_ATTEMPTS)
            & (slice_errors > 0)
        )
        .withColumn(
            "overall",
            base_counts.agg(struct(*sum_columns("attempts", "troubled"))).scalar(),
        )
        .filter(
            exact_product(slice_errors, total_attempts)
            >= exact_product(total_errors * SLICE_MIN_LIFT, slice_attempts)
        )
        .withColumn(
            "lift", (slice_errors / slice_attempts) / (total_errors / total_attempts)
        )
        .drop("conditions", "overall")
    )

    def slice_key(dimensions: tuple[str, ...] = SLICE_DIMENSIONS) -> Column:
        values = [
            when(lit(name in dimensions), col(name)).alias(name)
            for name in SLICE_DIMENSIONS
        ]
        return struct(*values)

    parent_keys = array(*map(slice_key, _dimension_subsets(SLICE_MAX_CONDITIONS - 1)))
    redundant_slices = (
        high_lift_slices.withColumn(
            "wider", explode(array_remove(parent_keys, slice_key()))
        )
        .join(high_lift_slices.select(slice_key().alias("wider")), "wider", "left_semi")
        .select(*SLICE_DIMENSIONS)
    )
    return null_safe_join(
        high_lift_slices, redundant_slices, SLICE_DIMENSIONS, "left_anti"
    )
