"""Toxicity scoring by the likelihood ratio of a toxic and a non-toxic language model.

Both are interpolated Kneser-Ney bigram models (Chen and Goodman, "An Empirical Study of Smoothing
Techniques for Language Modeling", 1998). A bigram backs off to the continuation counts of its
class, which in turn back off to continuation counts shared by both classes. This gives a reliable
probability even for a bigram that is rare or unseen in one class.

Toxic examples are scarce, so sampling noise in thousands of harmless words would outweigh the few
informative ones. The vocabulary is therefore limited to words and stems whose frequency differs
significantly between the classes. All others map to one out-of-vocabulary (OOV) token, within which
both classes share one distribution. Bigrams are stored sparsely, so the vocabulary can be any size.

The per-token log-likelihood ratio is calibrated to a probability by Platt scaling, fitted on
out-of-fold scores. Scoring requires no shuffle.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    broadcast,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    octet_length,
    pmod,
    sequence,
    split,
    transform,
    xxhash64,
    zeroifnull,
)

from fetchlens.llm.batches import (
    END_TOKEN,
    Batches,
    Tokens,
    to_binary_array,
    flatten_bytes,
    split_tokens,
    rebatch_by_text_size,
)
from fetchlens.llm.columns import let, text_or_empty
from fetchlens.sources.scratch import materialize

EXAMPLES_PER_CLASS = 20_000
# Critical value of the G-test (likelihood-ratio test) at p = 0.001.
MIN_G_STATISTIC = 10.83
# Minimum frequency ratio between classes, since large samples make even tiny effects significant.
MIN_PREFERENCE = 5
DISCOUNT = 0.75

_NUM_FOLDS = 3
_STEM_LENGTHS = (6, 4)
_SHINGLE_WORDS = 5
_MAX_WORD_BYTES = 128
_OTHER_ID, _END_ID = 0, 1
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


class BigramModels(NamedTuple):
    """Bigram models for both classes, with a vocabulary of ``size`` words.

    A bigram's ID is ``first * size + second``. ``seen`` holds the sorted IDs of observed bigrams,
    followed by a sentinel larger than any ID. The other arrays have one row per class: ``kept`` is
    the discounted probability of each observed bigram, ``backoff`` the backoff weight of each first
    word, and ``continuations`` the continuation probability of each second word.
    """

    size: int
    seen: np.ndarray
    kept: np.ndarray
    backoff: np.ndarray
    continuations: np.ndarray

    def chances(self, bigram_ids: np.ndarray) -> np.ndarray:
        """Return P(second word | first word) for each class and bigram ID."""
        first, second = np.divmod(bigram_ids, self.size)
        indices = np.searchsorted(self.seen, bigram_ids)
        discounted = self.kept[:, indices] * (self.seen[indices] == bigram_ids)
        return discounted + self.backoff[:, first] * self.continuations[:, second]


class ToxicityModel(NamedTuple):
    """The broadcast vocabulary and :class:`BigramModels`, plus the Platt scaling coefficients."""

    bigrams: Broadcast
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = EXAMPLES_PER_CLASS
) -> ToxicityModel:
    """Fit a toxicity model from ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Up to ``examples_per_class`` labelled IDs per class are sampled by hash. Label rows with a null
    are ignored, and an ID with conflicting labels is treated as toxic. Exact duplicates and most
    near-duplicates are removed. If either class has no examples, every text gets the same score.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"])
    doc_labels = materialize(
        doc_labels.groupBy("doc_id").agg(bool_or(col("toxic") != 0).alias("toxic"))
    )
    examples = _sample_examples(docs, doc_labels, examples_per_class)
    fold_counts = examples.groupBy("fold", "toxic").count().collect()
    doc_freqs = materialize(
        examples.mapInArrow(
            _count_document_frequencies, "word string, cell long, texts long"
        )
        .groupBy("word")
        .pivot("cell", range(2 * _NUM_FOLDS))
        .sum("texts")
        .fillna(0)
    )

    def fit(folds: list[int]) -> Broadcast:
        words = _select_vocabulary(doc_freqs, fold_counts, folds)
        models = _fit_bigrams(examples.filter(col("fold").isin(folds)), words)
        return docs.sparkSession.sparkContext.broadcast((words, models))

    folds = list(range(_NUM_FOLDS))
    holdout_dfs = (
        _with_evidence(
            examples.filter(col("fold") == fold), fit(folds[:fold] + folds[fold + 1 :])
        )
        for fold in folds
    )
    holdout_scores = (
        reduce(DataFrame.union, holdout_dfs).select("evidence", "toxic").toArrow()
    )
    coefs = _fit_platt_scaling(
        holdout_scores, dict(doc_labels.groupBy("toxic").count().collect())
    )
    return ToxicityModel(fit(folds), *coefs)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of being toxic) and ``evidence`` for each row.

    The score depends only on the text. All texts with no in-vocabulary words, including empty
    ones, get the same score.
    """
    scored = _with_evidence(docs.select("doc_id", text_or_empty()), model.bigrams)
    score = 1 / (1 + exp(-model.intercept - model.slope * col("evidence")))
    return scored.select("doc_id", score.alias("score"), "evidence")


def fit_kneser_ney(
    class_bigram_ids: np.ndarray,
    counts: np.ndarray,
    size: int,
    discount: float = DISCOUNT,
) -> BigramModels:
    """Fit both models from positive counts of distinct IDs. Class 1 IDs start at ``size**2``."""

    def interpolate(freqs: np.ndarray, lower_order: np.ndarray | float) -> np.ndarray:
        discounted = np.maximum(freqs - discount, 0) / np.maximum(
            freqs.sum(axis=-1, keepdims=True), 1
        )
        return discounted + (1 - discounted.sum(axis=-1, keepdims=True)) * lower_order

    def sum_by_class(
        words: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(classes * size + words, weights, 2 * size).reshape(2, size)

    classes, bigrams = np.divmod(class_bigram_ids, size**2)
    first, second = np.divmod(bigrams, size)
    observed_ids, inverse = np.unique(bigrams, return_inverse=True)
    shared_probs = interpolate(
        np.bincount(observed_ids % size, minlength=size), 1 / size
    )
    continuations = interpolate(sum_by_class(second), shared_probs)
    discounted = np.zeros((2, len(observed_ids) + 1))
    totals = sum_by_class(first, counts)[classes, first]
    discounted[classes, inverse] = np.maximum(counts - discount, 0) / totals
    backoff = 1 - sum_by_class(first, discounted[classes, inverse])
    return BigramModels(
        size, np.append(observed_ids, size**2), discounted, backoff, continuations
    )


def _sample_examples(
    docs: DataFrame, doc_labels: DataFrame, max_per_class: int
) -> DataFrame:
    is_toxic = col("toxic")
    id_hash = xxhash64("doc_id")
    negatives, positives = (
        doc_labels.filter(cond).orderBy(id_hash).limit(max_per_class)
        for cond in (~is_toxic, is_toxic)
    )

    def deduplicate(df: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy("doc_id", "text")
        )
        return df.withColumn("place", row_number).filter(col("place") == 1)

    def compute_minhash(words: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(words) - _SHINGLE_WORDS + 1, lit(1)))
        hashes = transform(
            starts, lambda i: xxhash64(F.slice(words, i, _SHINGLE_WORDS))
        )
        return array_min(hashes)

    return materialize(
        docs.select("doc_id", text_or_empty())
        .join(broadcast(negatives.union(positives)), "doc_id")
        .withColumn("minhash", let(split("text", r"\s+"), compute_minhash))
        .transform(deduplicate, "doc_id")
        .transform(deduplicate, "minhash", "toxic")
        .select("toxic", pmod("minhash", lit(_NUM_FOLDS)).alias("fold"), "text")
    )


def _tokenize(batch: pa.RecordBatch) -> Tokens:
    """Lowercase the texts and split them on whitespace and ASCII punctuation."""
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    data, offsets = flatten_bytes(
        pa.array([text.decode(errors="replace").lower() for text in texts])
    )
    return split_tokens(
        to_binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.large_string())
    )


def _get_labels(batch: pa.RecordBatch) -> np.ndarray:
    return batch["toxic"].cast(pa.int64()).to_numpy()


def _get_word_forms(words: pa.Array) -> list[pa.Array]:
    """Return the words and their stems. Stems end in a hyphen, so they never collide with words."""
    stems = (
        pc.utf8_replace_slice(words, length, 1 << 31, "-") for length in _STEM_LENGTHS
    )
    return [words, *stems]


def _count_document_frequencies(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Count the texts containing each word or stem, grouped by ``cell`` (``2 * fold + toxic``)."""
    for batch in rebatch_by_text_size(batches):
        tokens = _tokenize(batch)
        token_doc_indices = np.repeat(np.arange(len(batch)), tokens.sizes)
        doc_cells = 2 * batch["fold"].to_numpy() + _get_labels(batch)
        for form in map(pc.dictionary_encode, _get_word_forms(tokens.distinct)):
            words = form.dictionary
            pair_ids = np.sort(
                token_doc_indices * len(words) + form.indices.to_numpy()[tokens.codes]
            )
            doc_indices, codes = np.divmod(
                pair_ids[np.diff(pair_ids, prepend=-1) > 0], len(words)
            )
            keys, counts = np.unique(
                doc_cells[doc_indices] * len(words) + codes, return_counts=True
            )
            cells, codes = np.divmod(keys, len(words))
            yield pa.record_batch(
                {"word": words.take(codes), "cell": cells, "texts": counts}
            )


def _select_vocabulary(
    doc_freqs: DataFrame, fold_counts: list, folds: list[int]
) -> pa.Array:
    """Select the words whose document frequency differs by class, using Dunning's G-test."""
    class_totals = [
        sum(n for fold, label, n in fold_counts if fold in folds and label == toxic)
        for toxic in (0, 1)
    ]
    class_freqs = [
        sum(col(str(2 * fold + toxic)) for fold in folds) for toxic in (0, 1)
    ]

    def log_likelihood(hits: Column, trials: int) -> Column:
        return sum(
            zeroifnull(k * log(k / max(trials, 1))) for k in (hits, trials - hits)
        )

    unpooled_ll = sum(map(log_likelihood, class_freqs, class_totals))
    rates = [
        hits / max(trials, 1)
        for hits, trials in zip(class_freqs, class_totals, strict=True)
    ]
    vocabulary = (
        doc_freqs.withColumn(
            "significance",
            2 * (unpooled_ll - log_likelihood(sum(class_freqs), sum(class_totals))),
        )
        .filter(col("significance") >= MIN_G_STATISTIC)
        .filter(greatest(*rates) >= MIN_PREFERENCE * least(*rates))
        .filter(octet_length("word").between(1, _MAX_WORD_BYTES))
        .select("word")
        .toArrow()
    )
    return vocabulary["word"].cast(pa.large_string()).combine_chunks().sort()


def _encode_bigrams(
    tokens: Tokens, words: pa.Array, forms: list[pa.Array]
) -> np.ndarray:
    """Return each token's bigram ID, using the first of its forms found in the vocabulary.

    The end token of one text also serves as the start token of the next.
    """
    vocab_indices = pc.coalesce(*(pc.index_in(form, words) for form in forms))
    ids = pc.add(vocab_indices, _END_ID + 1).fill_null(_OTHER_ID)
    ids = pc.if_else(pc.equal(tokens.distinct, END_TOKEN), _END_ID, ids).to_numpy()[
        tokens.codes
    ]
    return np.roll(ids, 1).astype(np.int64, copy=False) * (len(words) + 2) + ids


def _count_bigrams(words: pa.Array, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Count bigrams per class. Words also count toward their stems, to cover unseen inflections."""
    class_offset = (len(words) + 2) ** 2
    for batch in rebatch_by_text_size(batches):
        tokens = _tokenize(batch)
        classes = np.repeat(_get_labels(batch), tokens.sizes)
        forms = _get_word_forms(tokens.distinct)
        previous_ids = -1
        for i in range(len(forms)):
            ids = classes * class_offset + _encode_bigrams(
                tokens, words, forms[i::-1] + forms[i:]
            )
            distinct_ids, counts = np.unique(
                ids[ids != previous_ids], return_counts=True
            )
            yield pa.record_batch({"cell": distinct_ids, "count": counts})
            previous_ids = ids


def _fit_bigrams(examples: DataFrame, words: pa.Array) -> BigramModels:
    partial_counts = examples.mapInArrow(
        partial(_count_bigrams, words), "cell long, count long"
    )
    class_bigram_ids, counts = (
        partial_counts.groupBy("cell").sum("count").toArrow().columns
    )
    return fit_kneser_ney(
        class_bigram_ids.to_numpy(), counts.to_numpy(), len(words) + 2
    )


def _compute_log_ratios(models: BigramModels, bigram_ids: np.ndarray) -> np.ndarray:
    encoded = pa.array(bigram_ids).dictionary_encode()
    distinct_ids = encoded.dictionary.to_numpy()
    first, second = np.divmod(distinct_ids, models.size)
    # Start and end frequencies only reflect text length, which should not affect the score.
    is_boundary = (second == _END_ID) | ((first == _END_ID) & (second == _OTHER_ID))
    oov_bigram_id = _OTHER_ID * models.size + _OTHER_ID
    non_toxic_ll, toxic_ll = np.log(
        models.chances(np.where(is_boundary, oov_bigram_id, distinct_ids))
    )
    return (toxic_ll - non_toxic_ll).astype(np.float32)[encoded.indices.to_numpy()]


def _with_evidence(df: DataFrame, bigrams: Broadcast) -> DataFrame:
    schema = df.drop("text").withColumn("evidence", lit(0.0)).schema
    return df.mapInArrow(partial(_compute_evidence, bigrams), schema)


def _compute_evidence(bigrams: Broadcast, batches: Batches) -> Iterator[pa.RecordBatch]:
    words, models = bigrams.value
    for batch in rebatch_by_text_size(batches):
        tokens = _tokenize(batch)
        bigram_ids = _encode_bigrams(tokens, words, _get_word_forms(tokens.distinct))
        log_ratio = tokens.sum_by_text(
            _compute_log_ratios(models, bigram_ids).astype(float)
        )
        evidence = pa.array(log_ratio / tokens.sizes)
        yield batch.drop_columns("text").append_column("evidence", evidence)


def _fit_platt_scaling(
    holdout_scores: pa.Table, label_counts: dict[bool, int]
) -> tuple[float, float]:
    """Fit Platt scaling, reweighting the classes to match their proportions in all labels."""
    evidence = holdout_scores["evidence"].to_numpy()
    toxic = holdout_scores["toxic"].to_numpy()
    prior = (label_counts.get(True, 0) + 0.1) / (sum(label_counts.values()) + 1)
    baseline_coefs = np.array([np.log(prior / (1 - prior)), 0.0])
    if (
        toxic.all()
        or not toxic.any()
        or evidence[toxic].mean() <= evidence[~toxic].mean()
    ):
        return tuple(baseline_coefs.tolist())
    weights = np.where(toxic, prior / toxic.mean(), (1 - prior) / (~toxic).mean())
    targets = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    features = np.column_stack([np.ones_like(evidence), evidence])

    def loss(coefs: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ coefs) - targets * (features @ coefs)
        )

    coefs = baseline_coefs
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -(features @ coefs)))
        hessian = features.T * (weights * probs * (1 - probs)) @ features
        step = np.linalg.pinv(hessian) @ (features.T @ (weights * (targets - probs)))
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs = coefs + step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(coefs.tolist())
