"""Decompose success rates into account and provider effects.

Success is modelled as the overall mean plus one effect per account and one per provider, fitted by
ridge regression. At the optimum, each effect equals the entity's excess successes, minus the part
explained by its counterparts' effects, divided by its attempts plus the L2 penalty.

The account effects can therefore be eliminated, and the provider effects solved by conjugate
gradient. Each iteration reads the cached account-provider counts and shuffles only aggregates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from fetchlens.functions.numbers import sum_columns
from fetchlens.functions.outcomes import SUCCESS, outcome_counts
from fetchlens.operators.equations import solve_conjugate_gradient
from fetchlens.operators.joins import null_safe_join
from fetchlens.report.threads import attempts, all_not_null
from fetchlens.sources.scratch import materialize

L2_PENALTY = 10.0


def fit_account_provider_effects(events: DataFrame) -> DataFrame:
    """Return each account's success rate adjusted for provider effects, and vice versa."""
    pairs = materialize(
        attempts(events, "account_id", "provider_id", "status")
        .filter(all_not_null("account_id"))
        .groupBy("account_id", "provider_id")
        .agg(*outcome_counts(SUCCESS))
    )
    (mean,) = pairs.agg(zeroifnull(F.sum("successes") / F.sum("attempts"))).first()
    pairs = pairs.withColumn("excess", col("successes") - col("attempts") * mean)
    with_effects = null_safe_join(
        pairs, _solve_provider_effects(pairs), ["provider_id"]
    )

    def aggregate_by(kind: str, effect: Column) -> DataFrame:
        grouped = with_effects.groupBy(
            lit(kind).alias("kind"), col(f"{kind}_id").alias("entity_id")
        )
        adjusted_rate = (mean + effect).alias("adjusted_success")
        return grouped.agg(*sum_columns("attempts", "successes"), adjusted_rate)

    residual = F.sum(col("excess") - col("attempts") * col("effect"))
    account_effect = residual / (F.sum("attempts") + L2_PENALTY)
    return aggregate_by("account", account_effect).union(
        aggregate_by("provider", F.max("effect"))
    )


def _solve_provider_effects(pairs: DataFrame) -> DataFrame:
    num_attempts = col("attempts")
    account_window = Window.partitionBy("account_id")
    # The fraction of a pair's value that is absorbed by its account's effect.
    leverage = num_attempts / (F.sum(num_attempts).over(account_window) + L2_PENALTY)

    def remove_account_effect(value: Column) -> Column:
        return value - col("leverage") * F.sum(value).over(account_window)

    # Cache partitioned by account; a broadcast join with the vector preserves that partitioning.
    edges = (
        pairs.withColumnRenamed("provider_id", "node")
        .withColumn("leverage", leverage)
        .cache()
    )

    def matvec(vector: DataFrame) -> DataFrame:
        product = remove_account_effect(num_attempts * col("input")).alias("product")
        penalties = vector.select("node", L2_PENALTY * col("input"))
        return (
            null_safe_join(edges, vector, ["node"])
            .select("node", product)
            .union(penalties)
        )

    diagonal = F.sum(num_attempts * (1 - col("leverage"))) + L2_PENALTY
    equations = (
        edges.withColumn("target", remove_account_effect(col("excess")))
        .groupBy("node")
        .agg(*sum_columns("target"), diagonal.alias("diagonal"))
    )
    try:
        return solve_conjugate_gradient(equations, matvec).toDF("provider_id", "effect")
    finally:
        edges.unpersist()
