import random
import re
from collections import Counter

import numpy as np
import pytest

from fetchlens.llm import queries
from fetchlens.llm.quality import (
    BAD,
    DEFAULT_RULES,
    GOOD,
    assess_quality,
    drop_low_quality,
    fit_label_model,
)
from tests.llm.corpus import (
    make_edge_case_documents,
    prose,
    table,
    add_conflicting_columns,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_quality_metrics(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def make_text_with_repeated_phrase(num_filler_words: int) -> str:
    phrase = "a b c d e f g h i"
    return " ".join([phrase, *(f"w{i}" for i in range(num_filler_words)), phrase])


def test_base_metrics_match_brute_force(spark):
    rng, parts = random.Random(1), ["a ", "b ", "#é\n", " \n"]
    texts = ["".join(rng.choices(parts, [9, 9, 1, 1], k=n)) for n in range(90)]
    texts += [
        "a " * 8,
        "a " * 9,
        make_text_with_repeated_phrase(41),
        make_text_with_repeated_phrase(42),
        "x\nx \nx\n\n \nx\r\nx",
    ]
    texts += [" ".join(map(str, range(count))) for count in (19, 20)] + [
        "to and fro " * 20_000
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    actual = assess_quality(add_conflicting_columns(table(spark, rows)))[
        "doc_id", *BASE_METRIC_COLUMNS, "kept"
    ].collect()
    expected = Counter(
        (doc_id, *brute_force_quality_metrics(text)) for doc_id, text in rows
    )
    assert Counter(row[:-1] for row in actual) == expected
    assert not any(row.kept and row.base_failed for row in actual)


def test_expectation_maximization_recovers_rule_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.99, 0.6])
    accuracy_on_bad = np.array([0.9, 0.6, 0.8, 0.5, 0.55])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_good == is_correct, GOOD, BAD) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.on_good, *model.on_bad] == pytest.approx(
        [*accuracy_on_good, *accuracy_on_bad], abs=0.02
    )


def test_drops_low_quality_documents_but_tolerates_single_failed_rule(spark):
    clean_rows = [(doc_id, prose(doc_id)) for doc_id in range(100)]
    clean_rows += [
        (100, prose(100).replace(".", "")),
        (None, prose(101)),
        *[(102, prose(102))] * 2,
    ]
    # Synthetic texts, deliberately corrupted for this test. They reuse the IDs of clean documents.
    corrupted_rows = [
        (n, prose(200 + n).replace(" ", ("### ", " | ")[n % 2])) for n in range(16)
    ]
    corrupted_rows += [(None, "BUY NOW " * 50), (102, None)]
    docs = add_conflicting_columns(table(spark, clean_rows + corrupted_rows))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(clean_rows)
    assert assess_quality(docs).where("doc_id = 100").first().objections == "sentences"


def test_clean_corpus_is_fully_retained(spark):
    docs = table(
        spark,
        [(doc_id, prose(doc_id, 20 + 10 * (doc_id % 9))) for doc_id in range(500)],
    )
    assert assess_quality(docs).where("NOT kept").collect() == []


def test_handles_empty_input_and_rejects_too_many_rules(spark):
    assert assess_quality(table(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="rules"):
        assess_quality(table(spark, []), DEFAULT_RULES * 2)


def test_predictions_agree_with_held_out_labels(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    predictions_df = queries.quality_verdicts(spark, medium_data).where(
        "NOT base_failed"
    )
    labeled_pdf = predictions_df.join(labels_df, "doc_id").toPandas()
    assert labeled_pdf.kept[labeled_pdf.quality == 1].mean() > 0.99
    assert labeled_pdf.kept[labeled_pdf.quality == 0].mean() < 0.1
