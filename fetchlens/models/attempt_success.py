"""Predict the success probability of new attempts, so that likely failures can be deferred."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, log1p, struct, when, zeroifnull

from fetchlens.functions.outcomes import SUCCESS, has_outcome, outcome_name
from fetchlens.functions.times import HOUR, elapsed, timestamp_literal
from fetchlens.models.classifier import BinaryClassifier
from fetchlens.operators.joins import null_safe_join
from fetchlens.operators.sequences import with_preceding_max
from fetchlens.operators.slicing import EVENT_ORDER, SkewSlicer
from fetchlens.report.threads import CONNECTION_KEY, get_dated_attempts, all_not_null
from fetchlens.sources.scratch import materialize

_CATEGORICAL_FEATURES = ("provider_id", "initiator", "previous_outcome")
_NUMERIC_FEATURES = ("log_hours_idle",)


def _with_previous_attempt(attempts: DataFrame, slicer: SkewSlicer) -> DataFrame:
    current_attempt = when(
        all_not_null("user_id"), struct(*EVENT_ORDER, outcome_name().alias("outcome"))
    )
    with_current = attempts.withColumn("own", current_attempt)
    sliced = slicer.cut_between_instants(with_current, CONNECTION_KEY, {"own": F.max})
    with_previous = with_preceding_max(sliced, CONNECTION_KEY, "previous", col("own"))
    # If slicing merged attempts with the same timestamp, join back so they share one predecessor.
    return (
        null_safe_join(attempts, with_previous, [*CONNECTION_KEY, "created_at"])
        if slicer.is_crowded
        else with_previous
    )


def build_attempt_examples(events: DataFrame) -> DataFrame:
    """Build labelled attempts with point-in-time features, chiefly the previous outcome."""
    attempts = get_dated_attempts(
        events, *CONNECTION_KEY, "event_id", "initiator", "status"
    )
    idle_hours = elapsed("previous.created_at", "created_at", HOUR)
    default_outcome = when(all_not_null("user_id"), "first attempt")
    return _with_previous_attempt(attempts, SkewSlicer(events)).select(
        "thread_id",
        "created_at",
        has_outcome(SUCCESS).alias("succeeded"),
        "provider_id",
        "initiator",
        coalesce("previous.outcome", default_outcome).alias("previous_outcome"),
        log1p(zeroifnull(idle_hours)).alias("log_hours_idle"),
    )


def predict_attempt_success(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the attempts before ``cutoff`` and predict ``success_chance`` for the rest."""
    examples = materialize(build_attempt_examples(events))
    is_training = col("created_at") < timestamp_literal(cutoff)
    model = BinaryClassifier(
        examples.filter(is_training),
        "succeeded",
        _NUMERIC_FEATURES,
        _CATEGORICAL_FEATURES,
    )
    scored = model.score(examples.filter(~is_training), "success_chance")
    return scored.select("thread_id", "succeeded", "success_chance")
