"""Estimate the probability that a running thread in a given status eventually completes.

The observed status transitions define one Markov chain per provider. The result is the probability
of absorption in the completed status, as opposed to the thread ending without completing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fetchlens.analytics.thread_flow import thread_steps
from fetchlens.functions.outcomes import SUCCESS, has_outcome
from fetchlens.operators.absorption import (
    MAX_CORE_STATES,
    compute_absorption_probabilities,
)
from fetchlens.operators.sequences import with_running_min, with_next
from fetchlens.operators.slicing import apply_with_hot_key_slicing
from fetchlens.sources.scratch import materialize


def count_status_transitions(events: DataFrame) -> DataFrame:
    """Count each provider's status transitions, up to each thread's first completion."""
    partition_keys = ["thread_id", "provider_id"]

    def get_transitions(steps: DataFrame) -> DataFrame:
        flagged = with_running_min(
            steps, partition_keys, "is_running", ~has_outcome(SUCCESS)
        )
        return with_next(flagged, partition_keys, ["status"]).filter("is_running")

    return (
        apply_with_hot_key_slicing(
            thread_steps(events, "provider_id"), partition_keys, get_transitions
        )
        .groupBy("provider_id", "status", col("next.status").alias("next_status"))
        .agg(count("*").alias("moves"))
    )


def compute_completion_probabilities(
    events: DataFrame, core_states: int = MAX_CORE_STATES
) -> DataFrame:
    """Return ``visits`` and ``completion_chance`` for each provider and status."""
    transitions = materialize(count_status_transitions(events))
    keys = ["provider_id", "status"]
    (completed_status,) = SUCCESS.statuses
    chains = transitions.toDF("chain", "state", "target", "weight")
    probabilities = compute_absorption_probabilities(
        chains, completed_status, core_states
    ).toDF(*keys, "completion_chance")
    return (
        transitions.groupBy(keys)
        .agg(F.sum("moves").alias("visits"))
        .join(probabilities, keys)
    )
