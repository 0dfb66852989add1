"""Predict dropout (churn): the probability that a user stops fetching from a provider."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from fetchlens.analytics.connections import user_attempts
from fetchlens.functions.outcomes import LOGIN, SUCCESS, has_outcome
from fetchlens.functions.times import DAY, MICROSECOND, elapsed, timestamp_literal
from fetchlens.models.classifier import BinaryClassifier
from fetchlens.report.threads import CONNECTION_KEY
from fetchlens.sources.scratch import materialize

PERIOD_DAYS = 28


def build_connection_examples(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Build connection features from the period before a cutoff, and labels from the one after.

    ``is_training`` marks examples whose cutoff is one period earlier, so their labels are fully
    observed by ``cutoff``.
    """
    days_to_cutoff = elapsed("created_at", timestamp_literal(cutoff), MICROSECOND) / (
        DAY / MICROSECOND
    )
    age = col("age")
    is_before_cutoff = age > 0
    activity = (
        user_attempts(events)
        .withColumn("is_training", explode(array(lit(True), lit(False))))
        .withColumn(
            "age", days_to_cutoff - col("is_training").cast("int") * PERIOD_DAYS
        )
        .filter((age <= PERIOD_DAYS) & (age > -PERIOD_DAYS))
        .groupBy(*CONNECTION_KEY, "is_training")
        .agg(
            bool_and(is_before_cutoff).alias("dropped_out"),
            count_if(is_before_cutoff).alias("attempts"),
            count_if(is_before_cutoff & (age <= 7)).alias("last_week"),
            count_if(is_before_cutoff & has_outcome(SUCCESS)).alias("successes"),
            count_if(is_before_cutoff & has_outcome(LOGIN)).alias("prompts"),
            F.min(when(is_before_cutoff, age)).alias("days_idle"),
            F.min(when(is_before_cutoff & has_outcome(SUCCESS), age)).alias(
                "days_unserved"
            ),
            F.max(age).alias("days_known"),
        )
        .filter(col("attempts") > 0)
    )
    attempts = col("attempts")
    daily_rate = least(attempts / greatest("days_known", lit(1)), lit(1))
    return activity.select(
        *CONNECTION_KEY,
        "is_training",
        "dropped_out",
        log(attempts).alias("log_attempts"),
        log1p("last_week").alias("log_last_week"),
        log1p("days_idle").alias("log_days_idle"),
        log1p(col("days_idle") * daily_rate).alias("log_visits_missed"),
        log1p(coalesce("days_unserved", "days_known")).alias("log_days_unserved"),
        log1p("days_known").alias("log_days_known"),
        (col("successes") / attempts).alias("success_share"),
        (col("prompts") / attempts).alias("prompt_share"),
    )


def predict_dropout(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict ``dropout_chance`` for each connection active in the 28 days before ``cutoff``."""
    examples = materialize(build_connection_examples(events, cutoff))
    key_and_label_cols = [*CONNECTION_KEY, "dropped_out"]
    feature_cols = examples.drop(*key_and_label_cols, "is_training").columns
    model = BinaryClassifier(
        examples.filter("is_training"), "dropped_out", feature_cols
    )
    scored = model.score(examples.filter(~col("is_training")), "dropout_chance")
    return scored.select(*key_and_label_cols, "dropout_chance")
