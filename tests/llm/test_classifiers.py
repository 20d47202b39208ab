import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from pricewright.llm import pu_learning, queries
from pricewright.llm.calibration import Calibration, sigmoid
from pricewright.llm.quality import QualityTrainingConfig, train_quality_model
from pricewright.llm.recipe import IS_HOLDOUT, read_corpus_table
from pricewright.llm.toxicity import (
    ToxicityTrainingConfig,
    drop_toxic,
    train_toxicity_model,
)
from tests.llm.corpora import (
    corpus,
    generate_random_text,
    table,
    with_conflicting_columns,
)
from tests.support import values

LABELS_SCHEMA = "doc_id long, label int"


@pytest.mark.parametrize(
    ("query", "column", "threshold"),
    [(queries.quality_scores, "quality", 0.5), (queries.toxicity_scores, "toxic", 0.7)],
)
def test_predicts_holdout_labels_without_leakage(
    spark, medium_dir, tmp_path, query, column, threshold
):
    rows = sorted(query(spark, medium_dir).collect())
    labels = read_corpus_table(spark, medium_dir, "labels")
    true_labels = dict(values(labels, "doc_id", column))
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )
    for label in 0, 1:
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        is_majority_class = (
            list(true_labels.values()).count(label) > len(true_labels) / 2
        )
        assert predictions.count(label) / len(predictions) >= (
            0.95 if is_majority_class else 0.6
        )

    docs = read_corpus_table(spark, medium_dir).select("doc_id", "text").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_labels = labels.selectExpr(
        "doc_id", f"IF({IS_HOLDOUT}, 1 - {column}, {column}) AS {column}"
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(query(spark, str(tmp_path)).collect()) == rows


def test_calibration_recovers_a_logistic_curve():
    rng = np.random.default_rng(1)
    scores = rng.normal(0.1, 0.2, 20_000)
    calibration = Calibration.fit(
        scores, rng.random(len(scores)) < sigmoid(12 * scores - 1)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (12, -1), rel=0.08
    )


def test_pu_risk_matches_supervised_risk_and_is_non_negative():
    positives = [{0: 1.0}, {0: 2.0, 1: 1.0}]
    negatives = [{1: 1.0}, {}, {0: 0.5}] * 2
    samples = positives, negatives, positives + negatives
    feature_maps = (
        pa.array(sample, pa.map_(pa.int32(), pa.float64())) for sample in samples
    )
    positive, negative, unlabeled = map(pu_learning.Examples.of, feature_maps)
    weights = np.array([1.5, 0.5, -1.0])
    supervised_risk = (
        0.25 * positive.loss(weights, 1)[0] + 0.75 * negative.loss(weights, 0)[0]
    )
    risk, gradient = pu_learning.non_negative_risk(
        weights, positive, unlabeled, prior=0.25
    )
    assert risk == pytest.approx(supervised_risk)
    perturbed_weights = weights + 1e-6 * np.eye(3)
    perturbed_risks = [
        pu_learning.non_negative_risk(w, positive, unlabeled, 0.25)[0]
        for w in perturbed_weights
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_risks) - risk) / 1e-6, abs=1e-5
    )
    clamped_risk = pu_learning.non_negative_risk(
        weights, positive, unlabeled, prior=0.9
    )[0]
    assert clamped_risk == pytest.approx(0.9 * positive.loss(weights, 1)[0])


def test_detects_unlabeled_toxic_documents(spark):
    rng = random.Random(2)
    # Synthetic toxic words with a shared stem and random suffixes.
    texts = [
        f"{generate_random_text(rng, 40)} {f'Blorg{generate_random_text(rng, 1)}!' * (n % 5 == 0)}"
        for n in range(600)
    ]
    docs = corpus(spark, texts)
    positive_labels = table(spark, LABELS_SCHEMA, [(n, 1) for n in range(0, 600, 15)])
    model = train_toxicity_model(
        docs, positive_labels, ToxicityTrainingConfig(prior=0.2)
    )
    assert sorted(values(drop_toxic(docs, model), "doc_id")) == [
        n for n in range(600) if n % 5
    ]
    assert model.probability(("harmless words " * 100_000 + "blorgish").encode()) >= 0.7


def test_quality_score_reflects_entire_long_document(spark):
    rng = random.Random(3)
    vocabulary = generate_random_text(rng, 200).split()

    def generate_text(label: int, num_words: int = 120) -> str:
        words = rng.choices(vocabulary, k=num_words)
        return " ".join(words) if label else "!! ".join(words).upper()

    docs = corpus(spark, [generate_text(n % 2) for n in range(200)])
    labels = table(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(200)])
    model = train_quality_model(
        docs, labels, QualityTrainingConfig(max_documents=80, max_bytes=50_000)
    )
    for label in 0, 1:
        prefix = generate_text(1 - label, 2000)
        assert round(model.probability(prefix.encode())) == 1 - label
        assert (
            round(model.probability((prefix + generate_text(label, 50_000)).encode()))
            == label
        )


@pytest.mark.parametrize("train", [train_quality_model, train_toxicity_model])
def test_handles_edge_case_rows(spark, train):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "a b"),
        (2, None),
        (3, ""),
        (4, "é " * 500_000),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (1, 1), (2, 0), (3, None), (4, 0), (None, 1), (9, 1)],
    )
    scores = values(docs.withColumn("score", train(docs, labels).score()), "score")
    assert all(0 < score < 1 for score in scores)
    assert scores[0] == scores[1] == scores[2] and scores[3] == scores[4]

    untrained_model = train(corpus(spark, []), table(spark, LABELS_SCHEMA, []))
    assert untrained_model.probability(b"anything") == 0.5
    assert corpus(spark, []).select(untrained_model.score()).collect() == []
