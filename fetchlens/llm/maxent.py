"""Numerical routines for a hashed maximum-entropy model with a class-factored softmax.

See Goodman, "Classes for Fast Maximum Entropy Training" (2001), and Mikolov et al., "Strategies for
Training Large Scale Neural Network Language Models" (2011). Every word belongs to one *leaf* of a
two-level tree, and

    P(word | history) = P(class | history) P(leaf | class, history) P(word | leaf).

The first two factors are softmaxes over :data:`BRANCHES` outputs. Each context feature hashes to
one row of weights, so a token accesses only a few rows regardless of the vocabulary size. The most
frequent words get dedicated leaves. The rest are hashed by prefix into shared leaves, where
P(word | leaf) is proportional to the word's smoothed count.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from fetchlens.llm.batches import Tokens, to_bytes_array, list_indices_and_positions

BRANCHES = 16
LEAVES = BRANCHES * BRANCHES
DEDICATED_LEAVES = LEAVES // 2
SHARED_LEAVES = LEAVES - DEDICATED_LEAVES
PREFIX_BYTES = 3

# Context features as (kind, lookback distances): a word bigram, a trigram and two skip-grams.
# Most words are rare, so two additional features use leaf IDs to generalize better.
FEATURES = (
    ("word", (1,)),
    ("word", (1, 2)),
    ("word", (2,)),
    ("word", (3,)),
    ("leaf", (1, 2)),
    ("leaf", (2,)),
)

_TOKENS_PER_STEP = 2_048
# A row's n-th update has learning rate 1 / (_INERTIA + n * _DECAY), so rare features change little.
_INERTIA, _DECAY = 12.0, 0.25
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Examples(NamedTuple):
    """The target leaf of each token, and one hash per context feature."""

    leaves: np.ndarray
    contexts: np.ndarray

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(self.leaves), _TOKENS_PER_STEP):
            batch_slice = slice(start, start + _TOKENS_PER_STEP)
            yield self.leaves[batch_slice], self.contexts[:, batch_slice]


class Tree(NamedTuple):
    """The softmax tree: the words with dedicated leaves, and each leaf's total smoothed count."""

    frequent_words: pa.Array
    leaf_mass: np.ndarray

    def examples(self, tokens: Tokens, shared_leaves: np.ndarray) -> Examples:
        """Build one example per token.

        ``shared_leaves`` gives the leaf to use for each distinct token if it has no dedicated leaf.
        """
        dedicated_leaves = (
            pc.index_in(tokens.distinct, self.frequent_words).fill_null(-1).to_numpy()
        )
        leaves = np.where(
            dedicated_leaves < 0, DEDICATED_LEAVES + shared_leaves, dedicated_leaves
        )[tokens.codes]
        words = to_bytes_array(tokens.distinct)
        hashes = np.fromiter(map(xxh32_intdigest, words), np.uint32)[tokens.codes]
        ids_by_kind = {"word": hashes, "leaf": leaves.astype(np.uint32) + 1}
        _, positions = list_indices_and_positions(tokens.sizes)
        contexts = np.empty((len(FEATURES), len(hashes)), np.uint32)
        for index, (kind, distances) in enumerate(FEATURES):
            contexts[index] = index + 1
            for distance in distances:
                lagged_ids = np.roll(ids_by_kind[kind], distance) * (
                    positions >= distance
                )
                contexts[index] = _mix_hashes(_mix_hashes(contexts[index]) + lagged_ids)
        return Examples(leaves, contexts)

    def biases(self) -> np.ndarray:
        """Return the root and per-class bias logits, which give a unigram model at zero weights."""
        mass = self.leaf_mass.reshape(BRANCHES, BRANCHES) + 1e-9
        node_mass = np.vstack([mass.sum(axis=1), mass])
        return np.log(node_mass / node_mass.sum(axis=1, keepdims=True)).astype(
            np.float32
        )


def zero_weights(table_bits: int) -> np.ndarray:
    return np.zeros((1 << table_bits, BRANCHES), np.float32)


def leaf_log10_probs(tree: Tree, weights: np.ndarray, examples: Examples) -> np.ndarray:
    """Return the log10 of P(class | history) P(leaf | class, history) for each example."""
    biases, log_probs = tree.biases(), []
    for leaves, contexts in examples.steps():
        _, probs, target_indices = _forward(weights, biases, leaves, contexts)
        log_probs.append(
            np.log10(probs.take(target_indices), dtype=np.float64)
            .reshape(2, -1)
            .sum(axis=0)
        )
    return np.concatenate(log_probs)


def run_gradient_ascent(
    tree: Tree, weights: np.ndarray, update_counts: np.ndarray, examples: Examples
) -> None:
    """Run mini-batch gradient ascent on the log-likelihood, updating ``weights`` in place.

    ``update_counts`` tracks the number of updates per weight row and is also modified in place.
    """
    # Scatter-add dominates the runtime, and is twice as fast with weight pairs viewed as complex64.
    weight_pairs = weights.view(np.complex64).ravel()
    columns = np.arange(BRANCHES // 2)
    biases = tree.biases()
    for leaves, contexts in examples.steps():
        rows, errors, target_indices = _forward(weights, biases, leaves, contexts)
        errors.ravel()[target_indices] -= 1
        np.add.at(update_counts, rows.ravel(), 1.0)
        step_sizes = (-1 / (_INERTIA + _DECAY * update_counts[rows])).astype(np.float32)
        for feature_rows, step_size in zip(rows, step_sizes, strict=True):
            pair_indices = (feature_rows * len(columns))[:, None] + columns
            np.add.at(
                weight_pairs,
                pair_indices.ravel(),
                (errors * step_size[:, None]).view(np.complex64).ravel(),
            )


def _forward(
    weights: np.ndarray, biases: np.ndarray, leaves: np.ndarray, contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the weight row indices, the softmax probabilities and the flat indices of the targets.

    Each array lists the class-level predictions first, followed by the leaf-level ones.
    """
    classes, branches = np.divmod(leaves, BRANCHES)
    nodes = np.concatenate([np.zeros_like(classes), classes + 1])
    hashes = _mix_hashes(np.tile(contexts, 2) + nodes.astype(np.uint32))
    rows = (hashes & (len(weights) - 1)).astype(np.intp)
    logits = biases.take(nodes, axis=0)
    for feature_rows in rows:
        logits += weights.take(feature_rows, axis=0)
    probs = np.exp(logits.clip(-40, 40, out=logits), out=logits)
    probs /= np.einsum("ij->i", probs)[:, None]
    return (
        rows,
        probs,
        np.arange(len(nodes)) * BRANCHES + np.concatenate([classes, branches]),
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 15)
