"""Deterministic stratified sampling of attempts for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, row_number, sha2

from fetchlens.functions.outcomes import outcome_name
from fetchlens.report.threads import attempts


def thread_review_sample(events: DataFrame, per_stratum: int = 5) -> DataFrame:
    """Sample the attempts with the lowest SHA-256 thread ID hashes per provider and outcome.

    ``weight`` scales each sampled row up to its stratum size. Spark also applies the rank limit
    before the shuffle, so each task shuffles at most ``per_stratum`` rows per stratum.
    """
    stratum_columns = ["provider_id", "outcome"]
    labelled_attempts = attempts(
        events, "event_id", "provider_id", "status"
    ).withColumn("outcome", outcome_name())
    stratum_sizes = labelled_attempts.groupBy(*stratum_columns).agg(
        count("*").alias("stratum_size")
    )
    sample_window = Window.partitionBy(*stratum_columns).orderBy(sha2("thread_id", 256))
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return (
        labelled_attempts.withColumn("draw_no", row_number().over(sample_window))
        .filter(col("draw_no") <= per_stratum)
        .join(stratum_sizes, stratum_columns)
        .select(
            "thread_id",
            "event_id",
            *stratum_columns,
            "stratum_size",
            weight.alias("weight")
        )
    )
