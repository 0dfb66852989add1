import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from fetchlens.llm import maxent, queries
from fetchlens.llm.batches import split_tokens
from fetchlens.llm.language_model import score_texts
from tests.llm.corpus import (
    make_edge_case_documents,
    prose,
    table,
    add_conflicting_columns,
)


def tokenize(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize("broadcast_tokens", [5, 10_000])
def test_counts_and_base_scores_match_brute_force(spark, broadcast_tokens):
    rows = [
        (doc_id, prose(doc_id)) for doc_id in range(12)
    ] + make_edge_case_documents()
    is_held_out = {doc_id: doc_id is not None and doc_id % 5 == 0 for doc_id, _ in rows}
    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out[doc_id]
        for token in tokenize(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def expected_row(doc_id: int | None, tokens: list) -> tuple:
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        num_known = sum(token in counts for token in tokens)
        return (
            doc_id,
            is_held_out[doc_id],
            len(tokens),
            num_known,
            counts.total(),
            round(base_score, 5),
        )

    docs = add_conflicting_columns(table(spark, rows))
    held_out = col("doc_id") % 5 == 0
    result = score_texts(
        docs, held_out, table_bits=12, broadcast_tokens=broadcast_tokens
    ).collect()
    expected = Counter(expected_row(doc_id, tokenize(text)) for doc_id, text in rows)
    assert Counter((*row[:5], round(row.base_score, 5)) for row in result) == expected
    assert all(-math.inf < row.score < 0 for row in result)


@pytest.fixture
def random_model() -> tuple[maxent.Tree, np.ndarray]:
    rng = np.random.default_rng(0)
    tree = maxent.Tree(pa.array([], pa.string()), rng.random(maxent.LEAVES) + 0.1)
    return tree, rng.normal(size=maxent.zero_weights(14).shape).astype(np.float32)


def make_single_context_examples(leaves: list[int]) -> maxent.Examples:
    context = np.arange(len(maxent.FEATURES), dtype=np.uint32) * 1_000_003
    return maxent.Examples(np.array(leaves), np.tile(context[:, None], len(leaves)))


def test_leaf_probabilities_sum_to_one(random_model):
    tree, weights = random_model
    all_leaves = make_single_context_examples(list(range(maxent.LEAVES)))
    assert (
        10 ** maxent.leaf_log10_probs(tree, weights, all_leaves)
    ).sum() == pytest.approx(1)
    untrained_probs = 10 ** maxent.leaf_log10_probs(tree, 0 * weights, all_leaves)
    assert untrained_probs == pytest.approx(
        tree.leaf_mass / tree.leaf_mass.sum(), rel=1e-4
    )


def test_weight_update_follows_numerical_gradient(random_model):
    (tree, weights), example = random_model, make_single_context_examples([37])
    updated = weights.copy()
    maxent.run_gradient_ascent(tree, updated, np.zeros(len(weights)), example)
    changed_indices = np.flatnonzero(updated != weights)
    gradient = []
    for index in changed_indices:
        epsilon = np.zeros_like(weights)
        epsilon.flat[index] = 0.01
        plus, minus = (
            maxent.leaf_log10_probs(tree, weights + delta, example)
            for delta in (epsilon, -epsilon)
        )
        gradient.append(plus[0] - minus[0])
    assert len(changed_indices) > 2 * len(maxent.FEATURES)
    assert (
        np.corrcoef((updated - weights).flat[changed_indices], gradient)[0, 1] > 0.9999
    )


def test_model_learns_word_order_and_skip_gram_dependencies(spark):
    rng = random.Random(4)

    def make_text(offset: int) -> str:
        open_ids = (rng.randrange(8) for _ in range(60))
        return " ".join(
            f"open{n} any{rng.randrange(30)} shut{(n + offset) % 8}" for n in open_ids
        )

    rows = [(doc_id, make_text(0)) for doc_id in range(400)]
    rows += [
        (-1, make_text(0)),
        (-2, make_text(1)),
        (-3, " ".join(reversed(make_text(0).split()))),
    ]
    scored = score_texts(table(spark, rows), col("doc_id") < 0, table_bits=16).where(
        "held_out"
    )
    reversed_doc, mismatched_doc, normal_doc = sorted(scored.collect())
    assert normal_doc.score > normal_doc.base_score + 50
    assert normal_doc.score > mismatched_doc.score + 30 > reversed_doc.score + 60


@pytest.mark.parametrize("between", ["so", "so so"])
def test_distinguishes_context_words_that_share_a_leaf(between):
    tree = maxent.Tree(
        pa.array(["so", "yes", "no"], pa.large_string()), np.ones(maxent.LEAVES)
    )

    def make_examples(texts: list[str]) -> maxent.Examples:
        tokens = split_tokens(pa.array(texts, pa.large_string()))
        return tree.examples(tokens, np.zeros(len(tokens.distinct), np.int32))

    train_texts = [f"agree {between} yes", f"refuse {between} no"]
    swapped_texts = [f"agree {between} no", f"refuse {between} yes"]
    weights = maxent.zero_weights(14)
    updates = np.zeros(len(weights))
    for _ in range(200):
        maxent.run_gradient_ascent(tree, weights, updates, make_examples(train_texts))
    train_score, swapped_score = (
        maxent.leaf_log10_probs(tree, weights, make_examples(texts)).sum()
        for texts in (train_texts, swapped_texts)
    )
    assert train_score > swapped_score + 1


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_texts(
        table(spark, [(1, "two words")]), lit(True), table_bits=8
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, pytest.approx(0))
    assert row.perplexity == pytest.approx(maxent.SHARED_LEAVES, rel=1e-4)
    assert score_texts(table(spark, []), lit(False), table_bits=8).isEmpty()


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_data):
    scored = (
        queries.language_model_scores(spark, medium_data).where("held_out").toPandas()
    )
    assert (scored.score > scored.base_score).mean() > 0.9
    assert (scored.score - scored.base_score).sum() / scored.n_tokens.sum() > 0.1
