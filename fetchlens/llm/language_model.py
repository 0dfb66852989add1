"""Score texts with a language model that is trained on the corpus itself.

Tokenization lowercases A to Z, splits on ASCII whitespace and appends an end-of-text token. The
model is defined in :mod:`fetchlens.llm.maxent`, and the job runs in three passes:

1. Count all tokens, pre-aggregating each batch before the shuffle.
2. Train for one epoch using iterative parameter mixing (McDonald et al., "Distributed Training
   Strategies for the Structured Perceptron", 2010). In each phase, all tasks start from the same
   weights and run gradient ascent on their own partition, and Spark averages the weight deltas.
3. Score. The counts of a fixed number of frequent tokens are broadcast. The remaining tokens are
   looked up with a join, which is then free of hot keys, so the vocabulary size is unbounded.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    substring,
    xxhash64,
    zeroifnull,
)

from fetchlens.llm.batches import (
    Batches,
    Tokens,
    to_binary_array,
    to_bytes_array,
    split_tokens,
    rebatch_by_text_size,
)
from fetchlens.llm.columns import text_or_empty
from fetchlens.llm.maxent import (
    LEAVES,
    DEDICATED_LEAVES,
    PREFIX_BYTES,
    SHARED_LEAVES,
    Examples,
    Tree,
    run_gradient_ascent,
    leaf_log10_probs,
    zero_weights,
)
from fetchlens.sources.scratch import materialize

SMOOTHING = 0.5
BROADCAST_TOKENS = 1 << 19
TABLE_BITS = 18
PHASES = 2

# Longer tokens are never broadcast, regardless of frequency, to bound the broadcast size in bytes.
_BROADCAST_TOKEN_BYTES = 128
_COUNT_BYTES_PER_BATCH = 1 << 23
_WEIGHT_BLOCKS = 256

_WEIGHT_DELTA_SCHEMA = "block long, tokens long, scale double, step binary"
_PARTIAL_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double,"
    " log_context double, rare_tokens array<string>"
)


def score_texts(
    docs: DataFrame,
    held_out: Column,
    table_bits: int = TABLE_BITS,
    phases: int = PHASES,
    broadcast_tokens: int = BROADCAST_TOKENS,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score all rows.

    Returns one row per input row with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens`` (training set size), ``perplexity``, and two log10
    probabilities: ``base_score`` from a smoothed unigram baseline and ``score`` from the full
    model. ``perplexity`` is derived from ``score``.

    An empty text counts as one token, and duplicate rows are not removed before training. With no
    training data, both models are uniform. ``score`` varies slightly with the input partitioning.
    """
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = docs.select(col("doc_id").cast("long"), held_out, text_or_empty())
    token_counts = materialize(
        texts.mapInArrow(_count_tokens, "token string, count long, uses long")
        .groupBy("token")
        .agg(F.sum("count").alias("count"), F.sum("uses").alias("uses"))
    )
    tree, train_tokens, vocab_size = _build_tree(token_counts)
    weights = _train(texts.filter(~col("held_out")), tree, table_bits, phases)

    frequent_counts = _collect_frequent_counts(token_counts, broadcast_tokens)
    model = docs.sparkSession.sparkContext.broadcast((weights, frequent_counts))
    scored = texts.mapInArrow(
        partial(_score_batches, tree, model), _PARTIAL_SCORE_SCHEMA
    )
    scored = _add_rare_tokens(scored, token_counts)
    n_tokens = col("n_tokens")
    log_counts = col("log_counts")
    log_total = math.log10(train_tokens + SMOOTHING * (vocab_size + 1))
    score = log_counts + col("log_context")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _tokenize(batch: pa.RecordBatch) -> Tokens:
    return split_tokens(pc.ascii_lower(batch["text"]))


def _count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield per-batch token frequencies in the training texts (``count``) and overall (``uses``)."""
    for batch in rebatch_by_text_size(batches, _COUNT_BYTES_PER_BATCH):
        tokens = _tokenize(batch)
        is_training = np.repeat(
            ~batch["held_out"].to_numpy(zero_copy_only=False), tokens.sizes
        )
        total_counts = np.bincount(tokens.codes)
        train_counts = np.bincount(
            tokens.codes[is_training], minlength=len(total_counts)
        )
        yield pa.record_batch(
            {"token": tokens.distinct, "count": train_counts, "uses": total_counts}
        )


def _filter_short_tokens(token_counts: DataFrame) -> DataFrame:
    return token_counts.filter(octet_length("token") <= _BROADCAST_TOKEN_BYTES)


def _collect_frequent_counts(token_counts: DataFrame, limit: int) -> dict[bytes, int]:
    """Collect the training counts of up to ``limit`` of the most frequent tokens in the corpus.

    The frequency threshold comes from a histogram of ``uses``, which has fewer than sqrt(2N) rows
    for N token occurrences.
    """
    cumulative_tokens = F.sum("tokens").over(Window.orderBy(desc("uses")))
    histogram = token_counts.groupBy("uses").agg(F.count("*").alias("tokens"))
    within_limit = histogram.withColumn("tokens", cumulative_tokens).filter(
        col("tokens") <= limit
    )
    frequent = _filter_short_tokens(token_counts).filter(
        col("uses") >= within_limit.agg(F.min("uses")).scalar()
    )
    tokens, counts = frequent.select("token", "count").toArrow().columns
    return dict(zip(to_bytes_array(tokens), counts.to_numpy().tolist(), strict=True))


def _build_tree(token_counts: DataFrame) -> tuple[Tree, int, int]:
    """Return the softmax tree, the number of training tokens and the vocabulary size."""
    vocabulary = token_counts.filter(col("count") > 0)
    frequent = (
        _filter_short_tokens(vocabulary)
        .orderBy(desc("count"), "token")
        .limit(DEDICATED_LEAVES)
        .toArrow()
    )
    words = frequent["token"].combine_chunks()
    dedicated_mass = frequent["count"].to_numpy() + SMOOTHING
    prefix = substring(col("token").cast("binary"), 1, PREFIX_BYTES)
    leaf_stats = (
        vocabulary.groupBy((F.crc32(prefix) % SHARED_LEAVES).alias("leaf"))
        .agg(F.sum("count").alias("tokens"), F.count("*").alias("words"))
        .collect()
    )
    leaf_mass = np.zeros(LEAVES)
    leaf_mass[: len(words)] = dedicated_mass
    # Reserve mass in every shared leaf for an out-of-vocabulary word.
    leaf_mass[DEDICATED_LEAVES:] = SMOOTHING
    for row in leaf_stats:
        leaf_mass[DEDICATED_LEAVES + row.leaf] += row.tokens + SMOOTHING * row.words
    np.subtract.at(
        leaf_mass, DEDICATED_LEAVES + _hash_to_shared_leaves(words), dedicated_mass
    )
    return (
        Tree(words, leaf_mass),
        sum(row.tokens for row in leaf_stats),
        sum(row.words for row in leaf_stats),
    )


def _hash_to_shared_leaves(words: pa.Array) -> np.ndarray:
    prefixes = pc.binary_slice(
        words.cast(pa.large_binary()), 0, PREFIX_BYTES
    ).dictionary_encode()
    hashes = np.fromiter(map(crc32, to_bytes_array(prefixes.dictionary)), np.int64)
    return (hashes % SHARED_LEAVES).astype(np.int32)[prefixes.indices.to_numpy()]


def _build_examples(tree: Tree, tokens: Tokens) -> Examples:
    return tree.examples(tokens, _hash_to_shared_leaves(tokens.distinct))


def _train(texts: DataFrame, tree: Tree, table_bits: int, phases: int) -> np.ndarray:
    if phases < 1 or 1 << table_bits < _WEIGHT_BLOCKS:
        raise ValueError(
            f"training needs a phase, and {_WEIGHT_BLOCKS} rows of weights or more"
        )
    weights = zero_weights(table_bits)
    for phase in range(phases):
        initial_weights = texts.sparkSession.sparkContext.broadcast(weights)
        deltas = (
            texts.filter(pmod(xxhash64("doc_id"), lit(phases)) == phase)
            .select("text")
            .mapInArrow(
                partial(_compute_local_deltas, tree, initial_weights),
                _WEIGHT_DELTA_SCHEMA,
            )
            .repartition("block")
            .mapInArrow(_average_deltas, "block long, step binary")
            .collect()
        )
        initial_weights.unpersist()
        for block, delta in deltas:
            weights.reshape(_WEIGHT_BLOCKS, -1)[block] += np.frombuffer(
                delta, np.float16
            )
    return weights


def _compute_local_deltas(
    tree: Tree, start: Broadcast, batches: Batches
) -> Iterator[pa.RecordBatch]:
    weights = start.value.copy()
    update_counts = np.zeros(len(start.value))
    n_tokens = 0
    for batch in rebatch_by_text_size(batches):
        tokens = _tokenize(batch)
        run_gradient_ascent(tree, weights, update_counts, _build_examples(tree, tokens))
        n_tokens += len(tokens.codes)
    if n_tokens:
        # Quantizing to int8 is precise enough, since rounding errors average out across tasks.
        delta = weights - start.value
        scale = float(np.abs(delta).max()) / 127 or 1.0
        quantized = np.rint(delta / scale).astype(np.int8)
        yield pa.record_batch(
            {
                "block": np.arange(_WEIGHT_BLOCKS),
                "tokens": np.full(_WEIGHT_BLOCKS, n_tokens),
                "scale": np.full(_WEIGHT_BLOCKS, scale),
                "step": to_binary_array(
                    quantized, np.linspace(0, quantized.nbytes, _WEIGHT_BLOCKS + 1)
                ),
            }
        )


def _average_deltas(batches: Batches) -> Iterator[pa.RecordBatch]:
    weighted_sums, token_totals = {}, {}
    for batch in batches:
        for block, n_tokens, scale, delta in zip(
            *batch.to_pydict().values(), strict=True
        ):
            weighted_sums[block] = weighted_sums.get(
                block, 0
            ) + n_tokens * scale * np.frombuffer(delta, np.int8)
            token_totals[block] = token_totals.get(block, 0) + n_tokens
    for block, delta in weighted_sums.items():
        average = (delta / token_totals[block]).astype(np.float16)
        yield pa.record_batch({"block": [block], "step": [average.tobytes()]})


def _score_batches(
    tree: Tree, model: Broadcast, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield partial scores that exclude the counts of ``rare_tokens``, which are joined in later.

    ``log_counts`` is the sum of the log10 smoothed counts, a term common to both scores.
    ``log_context`` is the remainder of the model score.
    """
    weights, frequent_counts = model.value
    for batch in rebatch_by_text_size(batches):
        tokens = _tokenize(batch)
        examples = _build_examples(tree, tokens)
        log_context = leaf_log10_probs(tree, weights, examples) - np.log10(
            tree.leaf_mass[examples.leaves]
        )
        counts = np.fromiter(
            map(frequent_counts.get, to_bytes_array(tokens.distinct), repeat(-1)), int
        )
        is_rare = (counts < 0)[tokens.codes]
        log_counts = np.log10(np.where(counts < 0, 1, counts + SMOOTHING))
        rare_offsets = np.append(0, np.cumsum(tokens.sum_by_text(is_rare))).astype(
            np.int32
        )
        rare_tokens = tokens.distinct.take(tokens.codes[is_rare])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": tokens.sizes,
                "n_known": tokens.sum_by_text((counts > 0)[tokens.codes]),
                "log_counts": tokens.sum_by_text(log_counts[tokens.codes]),
                "log_context": tokens.sum_by_text(log_context),
                "rare_tokens": pa.ListArray.from_arrays(rare_offsets, rare_tokens),
            }
        )


def _add_rare_tokens(scored: DataFrame, token_counts: DataFrame) -> DataFrame:
    scored = materialize(scored.withColumn("row_id", monotonically_increasing_id()))
    count = col("count")
    rare_token_stats = (
        scored.select("row_id", explode("rare_tokens").alias("token"))
        .join(token_counts, "token")
        .groupBy("row_id")
        .agg(
            count_if(count > 0).alias("known"),
            F.sum(log10(count + SMOOTHING)).alias("logs"),
        )
    )
    return scored.join(rare_token_stats, "row_id", "left").withColumns(
        {
            "n_known": col("n_known") + zeroifnull("known"),
            "log_counts": col("log_counts") + zeroifnull("logs"),
        }
    )
