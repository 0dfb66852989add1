"""Absorption probabilities for many Markov chains of any size, computed by state elimination.

Eliminating a state redirects its incoming transitions to its successors, which preserves absorption
probabilities. While a chain has too many states for one task, each iteration eliminates every state
that is cheaper to remove than its neighbours (about a third of a long path). The remaining *core*
is solved in a single task. The method is exact, so the core size affects only performance.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fetchlens.operators.joins import null_safe_join
from fetchlens.sources.scratch import IterativeMaterializer, materialize

# The dense matrix for a core of this size takes 32 MB.
MAX_CORE_STATES = 2_000

_STATE = ["chain", "state"]
_TARGET = ["chain", "target"]


def compute_absorption_probabilities(
    transitions: DataFrame, goal_state: str, max_core_states: int = MAX_CORE_STATES
) -> DataFrame:
    """Return each transient state's probability of reaching the goal as ``(chain, state, chance)``.

    ``transitions`` has string columns ``chain``, ``state`` and ``target``, and a positive
    ``weight``. A target with no outgoing transitions, such as null or ``goal_state``, is absorbing,
    and every state must be able to reach one. The probability is exactly 0 for states that cannot
    reach ``goal_state``.
    """
    transitions = transitions.withColumns(
        {"weight": col("weight").cast("double"), "in_core": lit(True)}
    )
    if (
        oversized_chains := _find_oversized_chains(transitions, max_core_states)
    ).isEmpty():
        return _solve_cores(transitions, goal_state)
    transition_materializer = IterativeMaterializer(transitions.sparkSession)
    pivot_materializer = IterativeMaterializer(transitions.sparkSession)
    while not oversized_chains.isEmpty():
        transitions = transition_materializer.advance(
            _eliminate_pivots(
                transitions,
                pivot_materializer.advance(
                    _select_pivot_transitions(transitions, oversized_chains)
                ),
            )
        )
        oversized_chains = _find_oversized_chains(transitions, max_core_states)

    core_probabilities = materialize(
        _solve_cores(transitions.where("in_core"), goal_state)
    )
    target_probability = when(col("target") == goal_state, 1.0).otherwise(
        zeroifnull("chance")
    )
    return core_probabilities.unionByName(
        null_safe_join(
            transitions.where(~col("in_core")),
            core_probabilities.toDF(*_TARGET, "chance"),
            _TARGET,
            "left",
        )
        .groupBy(_STATE)
        .agg(
            (F.sum(col("weight") * target_probability) / F.sum("weight")).alias(
                "chance"
            )
        )
    )


def _find_oversized_chains(transitions: DataFrame, max_core_states: int) -> DataFrame:
    state_counts = (
        transitions.where("in_core")
        .groupBy("chain")
        .agg(count_distinct("state").alias("states"))
    )
    return state_counts.where(col("states") > max_core_states).select("chain")


def _select_pivot_transitions(transitions: DataFrame, chains: DataFrame) -> DataFrame:
    """Select an independent set of states to eliminate and return their outgoing transitions.

    ``share`` is the transition probability, excluding self-loops.
    """
    outgoing = transitions.where(
        col("in_core") & ~col("target").eqNullSafe(col("state"))
    )
    outgoing = null_safe_join(outgoing, chains, ["chain"], "left_semi")
    incoming = outgoing.select("chain", col("target").alias("state"))
    out_degree = count("weight")
    fill_in_cost = out_degree * (count("*") - out_degree)
    rank = struct(fill_in_cost.alias("cost"), xxhash64("state").alias("draw"), "state")
    states = (
        outgoing.unionByName(incoming, allowMissingColumns=True)
        .groupBy(_STATE)
        .agg(F.sum("weight").alias("leaving"), rank.alias("rank"))
        .where(col("leaving").isNotNull())
    )
    ranked = null_safe_join(outgoing, states, _STATE)
    target_ranks = states.select(*_STATE, "rank").toDF(*_TARGET, "target_rank")
    costlier_state = greatest("rank", "target_rank")["state"].alias("state")
    non_pivots = (
        null_safe_join(ranked, target_ranks, _TARGET)
        .select("chain", costlier_state)
        .distinct()
    )
    probability = col("weight") / col("leaving")
    return null_safe_join(ranked, non_pivots, _STATE, "left_anti").select(
        *_STATE, "target", probability.alias("share")
    )


def _eliminate_pivots(
    transitions: DataFrame, pivot_transitions: DataFrame
) -> DataFrame:
    """Redirect the pivots' incoming transitions, and keep their outgoing ones outside the core."""
    redirects = pivot_transitions.toDF(*_TARGET, "onward", "share")
    is_redirected = col("share").isNotNull()
    redirected = null_safe_join(transitions, redirects, _TARGET, "left").select(
        *_STATE,
        when(is_redirected, col("onward")).otherwise(col("target")).alias("target"),
        (col("weight") * coalesce("share", lit(1.0))).alias("weight"),
        "in_core",
    )
    elimination_markers = pivot_transitions.select(
        *_STATE, "target", lit(0.0), lit(False)
    )
    return (
        redirected.union(elimination_markers)
        .groupBy(*_STATE, "target")
        .agg(F.sum("weight").alias("weight"), bool_and("in_core").alias("in_core"))
    )


def _solve_cores(transitions: DataFrame, goal_state: str) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need to import this package.
    def solve_chain(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf[pdf["state"] != pdf["target"]]
        states = pd.Index(sorted(set(pdf["state"])))
        source_idx = states.get_indexer(pdf["state"])
        target_idx = states.get_indexer(pdf["target"])
        weights = pdf["weight"].to_numpy()
        is_transient = target_idx >= 0
        transition_probs = weights / np.bincount(source_idx, weights)[source_idx]
        direct_goal_probs = np.bincount(
            source_idx, transition_probs * (pdf["target"] == goal_state).to_numpy()
        )
        transition_matrix = np.zeros((len(states), len(states)))
        np.add.at(
            transition_matrix,
            (source_idx[is_transient], target_idx[is_transient]),
            transition_probs[is_transient],
        )

        # Solve only for states that can reach the goal, so the others stay at exactly 0.
        can_reach_goal = frontier = direct_goal_probs > 0
        while (
            frontier := ~can_reach_goal & transition_matrix[:, frontier].any(axis=1)
        ).any():
            can_reach_goal = can_reach_goal | frontier
        coefficients = (
            np.eye(can_reach_goal.sum())
            - transition_matrix[np.ix_(can_reach_goal, can_reach_goal)]
        )
        absorption_probs = np.zeros(len(states))
        absorption_probs[can_reach_goal] = np.linalg.solve(
            coefficients, direct_goal_probs[can_reach_goal]
        ).clip(0, 1)
        return pd.DataFrame(
            {"chain": key[0], "state": states, "chance": absorption_probs}
        )

    return transitions.groupBy("chain").applyInPandas(
        solve_chain, "chain string, state string, chance double"
    )
