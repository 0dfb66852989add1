"""Identify the language of web pages by combining four signals with Bayes' rule.

- **The text**: a naive Bayes model of hashed byte n-grams, trained on labelled documents.
- **The declared language** in the markup, weighted by how well such declarations agree with the
  text across the crawl. A template's default "en" therefore carries less weight than a "de".
- **The top-level domain (TLD)** and **the host** give a hierarchical prior. The language counts of a
  host's other pages are smoothed towards the domain's other hosts, then the TLD's other domains,
  then the whole crawl. Leave-one-out counts avoid double counting and keep a page from voting for
  its own language.

The markup is parsed once. All later steps are aggregations and joins over one narrow row per page,
and heavy hosts and domains use broadcast joins instead of shuffles.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    lit,
    log,
    sign,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from fetchlens.llm.batches import Batches, flatten_bytes, rebatch_by_text_size
from fetchlens.llm.columns import nested_literal, let, text_or_empty, total
from fetchlens.llm.heavy_keys import skew_aware_join
from fetchlens.llm.markup import (
    extract_declared_language,
    extract_domain,
    extract_host,
    extract_tld,
    extract_visible_text,
)
from fetchlens.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# The main language of selected country-code TLDs. Other TLDs are estimated from their pages alone.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "uk": "en",
    "us": "en",
}

# Pseudocounts, in pages, for the parent prior, a country-code TLD and correct declarations.
_PARENT_PAGES = 5.0
_SUFFIX_PAGES = 20.0
_DECLARED_PAGES = 10.0
# Floor on the prior, since even a large monolingual host has occasional pages in other languages.
_MIN_LANGUAGE_SHARE = 0.01

_NGRAM_BYTES = (2, 4)
_BUCKET_BITS = 16
_TEXT_BYTES_PER_BATCH = 1 << 19
# Overlapping n-grams are highly correlated, so the log-likelihood of n of them is scaled to grow as sqrt(n).
_TEXT_WEIGHT = 0.25
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 0x7F else byte | 0x20 if chr(byte).isalpha() else 0
        for byte in range(256)
    ],
    np.uint32,
)


class TextModel(NamedTuple):
    """The model's languages and their log probabilities for each n-gram bucket."""

    languages: list[str]
    log_chances: Broadcast


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit the n-gram model on all documents with a non-null ``lang``.

    If there are none, the model's only language is :data:`UNDETERMINED`.
    """
    labelled_df = docs.filter(col("lang").isNotNull()).select("lang", text_or_empty())
    language_rows = labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    languages = sorted(row.lang for row in language_rows) or [UNDETERMINED]
    partial_counts_df = labelled_df.mapInArrow(
        partial(_count_ngrams, languages), "cell long, count long"
    )
    flat_indices, totals = (
        partial_counts_df.groupBy("cell").sum("count").toArrow().columns
    )
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    counts.ravel()[flat_indices.to_numpy()] = totals.to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Use the same floor for all languages so unseen n-grams do not favour those with little text.
    log_chances = np.log(frequencies + 0.05 / frequencies.shape[1]).astype(np.float32)
    log_chances[:, 0] = 0
    return TextModel(languages, docs.sparkSession.sparkContext.broadcast(log_chances))


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Return the most likely ``lang`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Also returns ``page_id``, the posterior ``confidence``, ``host``, and the prediction of each
    signal alone: ``text_lang``, ``declared_lang`` and ``prior_lang``. Missing signals are null and
    ignored; a page with null or empty columns gets the crawl's most common language. Ties go to
    the first language in sort order, and duplicate rows are each counted.
    """
    languages = model.languages
    features_df = _extract_page_features(pages, model)
    hosts = materialize(
        features_df.groupBy("host").agg(
            _sum_vectors("belief", languages).alias("host_pages")
        )
    )
    enriched_df = skew_aware_join(
        features_df, _add_leave_one_out_priors(hosts, languages), "host"
    )

    has_host = col("host") != ""
    other_page_counts = _subtract_vectors_clamped("host_pages", "belief")
    prior = when(
        has_host, _smooth_with_prior(other_page_counts, "outside_prior")
    ).otherwise(col("outside_prior"))
    log_prior = transform(
        "prior", lambda prob: log(prob + _MIN_LANGUAGE_SHARE / len(languages))
    )
    declared_log_probs = coalesce(
        try_element_at(_declaration_log_probs(features_df, languages), "declared_lang"),
        array_repeat(lit(0.0), len(languages)),
    )
    scored_df = enriched_df.withColumn("prior", prior).withColumn(
        "posterior",
        _softmax(
            _add_vectors(_add_vectors(log_prior, declared_log_probs), "text_evidence")
        ),
    )

    def argmax_language(scores_column: str) -> Column:
        position = array_position(scores_column, array_max(scores_column)).cast("int")
        return element_at(nested_literal(languages, "array<string>"), position)

    return scored_df.select(
        "page_id",
        argmax_language("posterior").alias("lang"),
        array_max("posterior").alias("confidence"),
        when(has_host, col("host")).alias("host"),
        when(col("grams") > 0, argmax_language("text_evidence")).alias("text_lang"),
        "declared_lang",
        argmax_language("prior").alias("prior_lang"),
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each byte, the hash buckets of the n-grams ending there and the index of its text.

    All non-letter ASCII characters map to the same blank, and all-blank n-grams hash to bucket 0.
    """
    data, offsets = flatten_bytes(texts)
    padding = max(_NGRAM_BYTES) - 1
    folded_bytes = np.insert(_CASE_FOLD_TABLE[data], np.repeat(offsets[1:], padding), 0)
    packed_windows = sum(
        np.roll(folded_bytes, lag) << 8 * lag for lag in range(padding + 1)
    )
    ngrams = np.stack(
        [packed_windows & np.uint32((1 << 8 * size) - 1) for size in _NGRAM_BYTES]
    )
    buckets = ngrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS
    return buckets.astype(np.intp), np.repeat(
        np.arange(len(texts)), np.diff(offsets) + padding
    )


def _count_ngrams(languages: list[str], batches: Batches) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS), np.int64)
    for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
        for language in batch["lang"].unique():
            buckets, _ = _hash_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            np.add.at(counts[languages.index(language.as_py())], buckets.ravel(), 1)
    counts[:, 0] = 0
    flat_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": flat_indices, "count": counts.ravel()[flat_indices]})


def _compute_text_likelihoods(
    log_chances: Broadcast, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
        buckets, text_indices = _hash_ngrams(batch["text"])
        ngram_counts = np.bincount(text_indices, np.count_nonzero(buckets, axis=0))
        log_likelihoods = [
            np.bincount(text_indices, row.take(buckets).sum(axis=0))
            for row in log_chances.value
        ]
        scores = (
            np.array(log_likelihoods)
            * _TEXT_WEIGHT
            / np.sqrt(np.maximum(ngram_counts, 1))
        )
        output_batch = batch.drop_columns("text").append_column(
            "grams", pa.array(ngram_counts)
        )
        yield output_batch.append_column("text_evidence", pa.array(scores.T.tolist()))


def _extract_page_features(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract each page's features, including ``belief``, its text-only language probabilities."""
    html = text_or_empty("html")
    parsed_df = pages.select(
        col("page_id").cast("long"),
        extract_host("url").alias("host"),
        extract_declared_language(html).alias("declared_lang"),
        extract_visible_text(html).alias("text"),
    )
    scored_df = parsed_df.mapInArrow(
        partial(_compute_text_likelihoods, model.log_chances),
        f"{parsed_df.drop('text').schema.toDDL()}, grams double, text_evidence array<double>",
    )
    text_probs = transform(
        _softmax(col("text_evidence")), lambda prob: prob * sign("grams")
    )
    return materialize(scored_df.withColumn("belief", text_probs))


def _add_leave_one_out_priors(hosts: DataFrame, languages: list[str]) -> DataFrame:
    """Add ``outside_prior``, each host's language prior estimated from the pages of other hosts."""
    hosts = hosts.withColumns(
        {"domain": extract_domain("host"), "suffix": extract_tld("host")}
    )
    domains = materialize(
        hosts.groupBy("domain", "suffix").agg(
            _sum_vectors("host_pages", languages).alias("domain_pages")
        )
    )
    tlds = domains.groupBy("suffix").agg(
        _sum_vectors("domain_pages", languages).alias("suffix_pages")
    )
    crawl_counts = (
        np.array(domains.agg(_sum_vectors("domain_pages", languages)).first()[0]) + 1
    )
    crawl_prior = nested_literal(
        (crawl_counts / crawl_counts.sum()).tolist(), "array<double>"
    )

    tld_language = try_element_at(
        nested_literal(SUFFIX_LANGUAGES, "map<string,string>"), "suffix"
    )
    tld_pseudocounts = transform(
        nested_literal(languages, "array<string>"),
        lambda language: when(language == tld_language, _SUFFIX_PAGES).otherwise(0.0),
    )
    other_domain_counts = _add_vectors(
        _subtract_vectors_clamped("suffix_pages", "domain_pages"), tld_pseudocounts
    )
    other_host_counts = _subtract_vectors_clamped("domain_pages", "host_pages")
    prior = _smooth_with_prior(
        other_host_counts, _smooth_with_prior(other_domain_counts, crawl_prior)
    )
    return materialize(
        skew_aware_join(hosts.drop("suffix"), domains, "domain")
        # Extracted TLDs have at most three letters, so this table is small enough to broadcast.
        .join(broadcast(tlds), "suffix").select(
            "host", "host_pages", prior.alias("outside_prior")
        )
    )


def _declaration_log_probs(features_df: DataFrame, languages: list[str]) -> Column:
    """Return a map from each known declared language to its log probability given each true language."""
    by_declared_lang = features_df.filter(col("declared_lang").isin(languages)).groupBy(
        "declared_lang"
    )
    confusion_matrix = np.eye(len(languages)) * _DECLARED_PAGES + 1 / len(languages)
    for language, soft_counts in by_declared_lang.agg(
        _sum_vectors("belief", languages)
    ).collect():
        confusion_matrix[languages.index(language)] += soft_counts
    log_probs = np.log(confusion_matrix / confusion_matrix.sum(axis=0)).tolist()
    return nested_literal(
        dict(zip(languages, log_probs, strict=True)), "map<string,array<double>>"
    )


def _sum_vectors(vector_column: str, languages: list[str]) -> Column:
    return array(
        *(
            zeroifnull(F.sum(col(vector_column)[index]))
            for index in range(len(languages))
        )
    )


def _add_vectors(left: Column | str, right: Column | str) -> Column:
    return zip_with(left, right, lambda x, y: x + y)


def _subtract_vectors_clamped(left: str, right: str) -> Column:
    return zip_with(left, right, lambda x, y: greatest(x - y, lit(0.0)))


def _smooth_with_prior(counts: Column, prior: Column | str) -> Column:
    return _normalize(
        zip_with(counts, prior, lambda count, prob: count + _PARENT_PAGES * prob)
    )


def _softmax(scores: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return let(
            array_max(values),
            lambda max_value: transform(values, lambda x: exp(x - max_value)),
        )

    return _normalize(let(scores, shifted_exp))


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return let(
            total(values),
            lambda weight_sum: transform(values, lambda x: x / weight_sum),
        )

    return let(weights, divide_by_sum)
