import random

import numpy as np
import pytest

from fetchlens.llm import queries
from fetchlens.llm.toxicity import fit_toxicity, fit_kneser_ney, score_toxicity
from tests.llm.corpus import (
    make_edge_case_documents,
    prose,
    table,
    add_conflicting_columns,
)

# Fictional insults used as test data.
INSULTS = ["Grubnik!", "SNARFLER", "snarflers,", "Ölgrump"]


def make_toxic_text(seed: int, insults: list[str] = INSULTS) -> str:
    rng = random.Random(seed)
    words = prose(seed).split(" ")
    for _ in range(4):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def make_labels_df(spark, rows):
    return table(spark, rows, "doc_id", "toxic")


def predict_all_probabilities(counts: np.ndarray, **options) -> np.ndarray:
    nonzero_indices = np.flatnonzero(counts)
    vocab_size = counts.shape[-1]
    models = fit_kneser_ney(
        nonzero_indices, counts.ravel()[nonzero_indices], vocab_size, **options
    )
    return models.chances(np.arange(vocab_size**2)).reshape(counts.shape)


def test_kneser_ney_matches_hand_computed_probabilities():
    counts = np.array([[[2, 1], [0, 1]], [[0, 4], [0, 0]]])
    shared_backoff = np.array([0.5 + 0.5, 1.5 + 0.5]) / 3
    class0_backoff = (np.array([0.5, 1.5]) + shared_backoff) / 3
    class1_backoff = np.array([0, 0.5]) + shared_backoff / 2
    expected = [
        [
            (np.array([1.5, 0.5]) + class0_backoff) / 3,
            np.array([0, 0.5]) + class0_backoff / 2,
        ],
        [(np.array([0, 3.5]) + class1_backoff / 2) / 4, class1_backoff],
    ]
    assert predict_all_probabilities(counts, discount=0.5) == pytest.approx(
        np.array(expected)
    )


def test_probabilities_are_positive_and_sum_to_one_for_every_context():
    counts = np.random.default_rng(0).poisson(0.2, (2, 12, 12))
    counts[1, 3] = counts[:, :, 5] = 0
    probabilities = predict_all_probabilities(counts)
    assert probabilities.min() > 0
    assert probabilities.sum(axis=2) == pytest.approx(np.ones((2, 12)))


def test_classifies_unseen_texts_despite_duplicates_and_noisy_labels(spark):
    train_rows = [
        (doc_id, prose(doc_id) if doc_id % 5 else make_toxic_text(doc_id))
        for doc_id in range(200)
    ]
    duplicate_rows = [
        (doc_id, f"{make_toxic_text(0)} harmless zebras") for doc_id in range(200, 300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 200)) for doc_id in range(300)]
    labels += [
        (0, 0),
        (1, None),
        (None, 1),
        (7_000, 1),
        (900, 0),
        (903, 0),
        (903, 0),
        (905, 0),
    ]
    docs = add_conflicting_columns(
        table(spark, train_rows + duplicate_rows + make_edge_case_documents())
    )
    model = fit_toxicity(docs, make_labels_df(spark, labels))

    toxic_rows = [
        (1, make_toxic_text(500)),
        (1, make_toxic_text(501, ["snarfling", "ÖLGRUMPS"])),
        (1, "grubnik"),
    ]
    non_toxic_rows = [
        (0, prose(502)),
        (0, "harmless zebras"),
        *make_edge_case_documents(),
    ]
    scored_rows = score_toxicity(
        add_conflicting_columns(table(spark, toxic_rows + non_toxic_rows)), model
    ).collect()
    assert len(scored_rows) == len(toxic_rows + non_toxic_rows)
    assert [
        row for row in scored_rows if row.doc_id == 1 and not 0.8 < row.score <= 1
    ] == []
    assert [
        row for row in scored_rows if row.doc_id != 1 and not 0 <= row.score < 0.3
    ] == []


def test_all_discriminative_words_affect_score_in_large_vocabulary(spark):
    # Four-digit numbers serve as synthetic insults.
    insults = [str(number) for number in range(1_000, 2_500)]
    toxic_texts = [
        " ".join(random.Random(seed).sample(insults, 750)) for seed in range(90)
    ]
    texts = [*toxic_texts, *map(prose, range(90))]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    model = fit_toxicity(table(spark, enumerate(texts)), make_labels_df(spark, labels))

    test_rows = [(0, ""), *((1, f"{insult} {insult} {insult}") for insult in insults)]
    baseline_row, *scored_rows = sorted(
        score_toxicity(table(spark, test_rows), model).collect()
    )
    assert sum(row.evidence != baseline_row.evidence for row in scored_rows) == len(
        insults
    )
    assert min(row.score for row in scored_rows) > 0.5


@pytest.mark.parametrize("labels", [[], [(903, 0), (906, 0)]])
def test_score_is_constant_and_low_without_toxic_examples(spark, labels):
    docs = table(spark, make_edge_case_documents())
    model = fit_toxicity(docs, make_labels_df(spark, labels))
    (score,) = {row.score for row in score_toxicity(docs, model).collect()}
    assert 0 < score < 0.3
    assert score_toxicity(docs.limit(0), model).isEmpty()


def test_held_out_accuracy(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    scored_df = queries.toxicity_scores(spark, medium_data).where("held_out")
    labeled_pdf = scored_df.join(labels_df, "doc_id").toPandas()
    assert labeled_pdf.predicted[labeled_pdf.toxic == 1].mean() > 0.6
    assert labeled_pdf.predicted[labeled_pdf.toxic == 0].mean() < 0.03
