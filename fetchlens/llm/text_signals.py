r"""Text statistics computed per row with Spark built-in functions.

Words are split on ASCII whitespace, which is what ``\s`` matches in Spark's regular expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fetchlens.llm.columns import let, total

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8

_SKETCH_POSITIONS = (0, 2, 4, 5, 7)
_SHORT_WORD_PATTERN = r"(?<!\S)\p{L}{1,3}(?!\S)"
_NON_ALPHA_WORD_PATTERN = r"(?<!\S)(?=\S)\P{L}+?(?!\S)"
_SENTENCE_END_PATTERN = r"""[.!?…。"'”»)]\s*+$"""


def compute_text_signals(text: Column) -> Column:
    """Return a generator column that produces one row of counts, all zero for an empty text.

    - ``n_words`` and ``word_chars``: words and the total number of code points in them.
    - ``n_symbols``: characters matching :data:`SYMBOL_PATTERN`.
    - ``n_lines``: non-blank lines. Of these, ``n_dup_lines`` duplicate an earlier line and
      ``n_sentence_lines`` end with sentence-ending punctuation.
    - ``n_repeat_words``: words covered by an n-gram of :data:`REPEAT_WINDOW` words that occurs
      more than once, including its first occurrence.
    - ``n_distinct_words``, ``n_short_words`` (one to three letters) and ``n_letterless_words``.
    - ``n_letters`` and ``n_capitals``.
    """

    def build_signals(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        signals = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_sentence_lines": size(
                F.filter(lines, lambda line: line.rlike(_SENTENCE_END_PATTERN))
            ),
            "n_distinct_words": size(array_distinct(words)),
            "n_short_words": regexp_count(text, lit(_SHORT_WORD_PATTERN)),
            "n_letterless_words": regexp_count(text, lit(_NON_ALPHA_WORD_PATTERN)),
            "n_letters": length(text) - length(regexp_replace(text, r"\p{L}+", "")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in signals.items())
        )

    parts = struct(
        regexp_extract_all(text, lit(r"\S+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    return inline(transform(array(parts), build_signals))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no repeats, which hashing a few words of each n-gram confirms cheaply. Only the
    remaining texts need their n-grams sorted.
    """
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def count_distinct_sketches(hashes: Column) -> Column:
        def build_sketch(start: Column) -> Column:
            return xxhash64(
                *(get(hashes, start + offset) for offset in _SKETCH_POSITIONS)
            )

        return size(array_distinct(transform(starts, build_sketch)))

    def build_ngram(start: Column) -> Column:
        text = array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return struct(text.alias("text"), start.alias("start"))

    n_distinct_sketches = let(
        transform(words, lambda word: xxhash64(word)), count_distinct_sketches
    )
    repeat_starts = let(sort_array(transform(starts, build_ngram)), _find_repeat_starts)
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(n_distinct_sketches == size(starts), 0)
        .otherwise(let(repeat_starts, _count_covered_words))
    )


def _find_repeat_starts(windows: Column) -> Column:
    def has_adjacent_duplicate(ngram: Column, index: Column) -> Column:
        prev_text, next_text = (
            get(windows, index + offset)["text"] for offset in (-1, 1)
        )
        return (ngram["text"] == prev_text) | (ngram["text"] == next_text)

    return sort_array(F.filter(windows, has_adjacent_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return least(lit(REPEAT_WINDOW), start - get(starts, index - 1))

    return total(transform(starts, count_newly_covered))
