"""Find licence notices with a positional index of rare words, using only built-in functions.

Words are the runs of digits, letters A to Z in either case, and characters beyond ASCII.

1. One pass over the texts keeps the words that occur in any template, with their positions. Their
   inverse document frequencies (IDF) are counted over the whole corpus.
2. Each template is indexed under its *anchor*: the word of its key phrases with the highest IDF.
   A text looks up only these rare words. Since every match must hold its anchor, none is missed.
3. The postings of the template are intersected with the words around the anchor, by their
   positions relative to it, and its key phrases are verified word for word.

Only the index is broadcast, and the only shuffle of any size has one short row per document.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    col,
    collect_set,
    count,
    exists,
    explode,
    forall,
    get,
    greatest,
    inline,
    inline_outer,
    lit,
    lower,
    monotonically_increasing_id,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from fetchlens.llm.columns import nested_literal, text_or_empty, total
from fetchlens.llm.license_templates import DEFAULT_TEMPLATES, Template
from fetchlens.sources.scratch import materialize

MIN_COVERAGE = 0.5
MAX_SHIFT = 2

# Listed one by one, the separators become a lookup table; as ranges they are ten times slower.
_SEPARATOR_PATTERN = "[{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)
_INDEX_SCHEMA = (
    "array<struct<word string, label string, base boolean, anchor_at int, weight double,"
    " postings array<struct<word string, offset int, idf double>>,"
    " key_phrases array<struct<words array<string>, offset int>>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
    max_shift: int = MAX_SHIFT,
) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, and the notices found.

    A notice matches where all its key phrases stand, and words that make up ``min_coverage`` of its
    IDF, each within ``max_shift`` words of its place.

    - ``n_base`` counts the places of base phrases. ``first_word`` and ``last_word`` are their
      smallest and largest start, from 0, or null.
    - ``base_labels`` and ``labels`` (of all templates) are distinct, sorted and comma-joined.
    - ``score`` is the best coverage of a matching template.

    A text without notices, such as an empty one, has empty labels and the score 0.
    """
    vocabulary = sorted(
        {word for template in templates for word in _tokenize_notice(template.notice)}
    )
    files = materialize(
        docs.select(
            "doc_id", _extract_vocabulary_hits(text_or_empty(), vocabulary)
        ).withColumn("row_id", monotonically_increasing_id())
    )
    idf = _compute_idf(files, vocabulary)
    entries = [_build_index_entry(template, idf) for template in templates]
    index = docs.sparkSession.range(0, 1, 1, 1).select(
        inline(nested_literal(entries, _INDEX_SCHEMA))
    )
    reach = max(len(entry["postings"]) for entry in entries) + max_shift
    anchors = _find_anchors(sorted({entry["word"] for entry in entries}), reach)

    coverage = when(_has_key_phrases(max_shift), _coverage(max_shift))
    is_match = col("coverage") >= min_coverage
    is_base = is_match & col("base")
    base_start = when(is_base, col("position") - col("anchor_at")).cast("long")

    def labels(condition: Column) -> Column:
        return array_join(sort_array(collect_set(when(condition, col("label")))), ",")

    return (
        files.select("row_id", "doc_id", "n_words", inline_outer(anchors))
        .join(broadcast(index), "word", "left")
        .withColumn("coverage", coverage)
        .groupBy("row_id", "doc_id", "n_words")
        .agg(
            count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            labels(is_base).alias("base_labels"),
            labels(is_match).alias("labels"),
            F.max(when(is_match, col("coverage")).otherwise(0.0)).alias("score"),
        )
        .drop("row_id")
    )


def _tokenize_notice(notice: str) -> list[str]:
    if not notice.isascii():
        raise ValueError(f"a template must be written in ASCII: {notice!r}")
    return [word for word in re.split(_SEPARATOR_PATTERN, notice.lower()) if word]


def _extract_vocabulary_hits(text: Column, vocabulary: list[str]) -> Column:
    """A generator of ``n_words``, and of ``hits``: the words of the vocabulary, with positions."""

    def hit(word: Column, position: Column) -> Column:
        # The fast lower() also folds a few other characters into ASCII, so it only preselects.
        exact = translate(word, string.ascii_uppercase, string.ascii_lowercase)
        found = struct(position.alias("position"), exact.alias("word"))
        return when(lower(word).isin(vocabulary), found)

    def summary(words: Column) -> Column:
        hits = array_compact(transform(words, hit))
        return struct(F.size(words).cast("long").alias("n_words"), hits.alias("hits"))

    words = array_remove(split(text, _SEPARATOR_PATTERN), "")
    return inline(transform(array(words), summary))


def _compute_idf(files: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    words = files.select(explode(array_distinct("hits.word")).alias("word"))
    holders = dict(
        words.filter(col("word").isin(vocabulary)).groupBy("word").count().collect()
    )
    size = files.count()
    return {
        word: math.log(1 + (size + 1) / (holders.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_index_entry(template: Template, idf: Mapping[str, float]) -> dict:
    words = _tokenize_notice(template.notice)
    phrases = [_tokenize_notice(phrase) for phrase in template.key_phrases]
    starts = [
        next(
            (at for at in range(len(words)) if words[at : at + len(phrase)] == phrase),
            None,
        )
        for phrase in phrases
    ]
    if not phrases or not all(phrases) or None in starts:
        raise ValueError(
            f"{template.label} needs key phrases that are part of its notice"
        )
    placed = list(zip(phrases, starts, strict=True))
    mandatory = (
        start + step for phrase, start in placed for step in range(len(phrase))
    )
    anchor = max(mandatory, key=lambda at: idf[words[at]])
    return {
        "word": words[anchor],
        "label": template.label,
        "base": template.base,
        "anchor_at": anchor,
        "weight": sum(idf[word] for word in words),
        "postings": [
            {"word": word, "offset": at - anchor, "idf": idf[word]}
            for at, word in enumerate(words)
        ],
        "key_phrases": [
            {"words": phrase, "offset": start - anchor} for phrase, start in placed
        ],
    }


def _find_anchors(anchor_words: list[str], reach: int) -> Column:
    """The hits that are anchors, each with the hits ``nearby``: at least ``reach`` on each side."""

    def anchor(hit: Column, index: Column) -> Column:
        nearby = F.slice("hits", greatest(index + 1 - reach, lit(1)), 2 * reach + 1)
        return when(hit["word"].isin(anchor_words), hit.withField("nearby", nearby))

    return array_compact(transform("hits", anchor))


def _is_near_offset(hit: Column, offset: Column, max_shift: Column | int) -> Column:
    return F.abs(hit["position"] - col("position") - offset) <= max_shift


def _coverage(max_shift: int) -> Column:
    def is_present(posting: Column) -> Column:
        word, offset = posting["word"], posting["offset"]
        return exists(
            "nearby",
            lambda it: _is_near_offset(it, offset, max_shift) & (it["word"] == word),
        )

    return F.round(total(F.filter("postings", is_present)["idf"]) / col("weight"), 9)


def _has_key_phrases(max_shift: int) -> Column:
    def is_present(phrase: Column) -> Column:
        length = F.size(phrase["words"])
        holds_anchor = phrase["offset"].between(1 - length, 0)
        shift = when(holds_anchor, 0).otherwise(max_shift)

        def starts_it(hit: Column, index: Column) -> Column:
            span = get("nearby", index + length - 1)["position"] - hit["position"] + 1
            return (
                _is_near_offset(hit, phrase["offset"], shift)
                & (span == length)
                & (F.slice("nearby.word", index + 1, length) == phrase["words"])
            )

        return F.size(F.filter("nearby", starts_it)) > 0

    return forall("key_phrases", is_present)
