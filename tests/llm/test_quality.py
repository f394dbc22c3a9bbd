"""Test the quality classifier's components and held-out accuracy. The low-quality texts are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm.quality import (
    FourierFeatures,
    QualityConfig,
    fit_quality,
    quality_score,
)
from riskframe.llm.text_statistics import STATISTICS, text_statistics
from riskframe.runtime import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_prose, words

LABEL_SCHEMA = "doc_id long, label int"


def examples(rng, count):
    def generate_low_quality_text():
        tokens = words(rng, rng.randint(20, 200))
        return rng.choice(
            (
                " | ".join(tokens),
                "!! ".join(tokens).upper(),
                " ".join(tokens[:2] * len(tokens)),
            )
        )

    labels = [int(n % 4 > 0) for n in range(count)]
    return [
        (
            generate_prose(rng, rng.randint(2, 60))
            if label
            else generate_low_quality_text()
        )
        for label in labels
    ], labels


def score_texts(spark, model, texts):
    docs = make_documents(spark, texts)
    return np.array(
        [row[0] for row in docs.select(quality_score(docs, model)).collect()]
    )


@pytest.fixture(scope="module")
def training():
    return examples(Random(1), 400)


@pytest.fixture(scope="module")
def model(spark, training):
    texts, labels = training
    edge_case_labels = [(0, 0), (1, None), (400, 1), (401, 1), (None, 0)]
    docs = make_documents(spark, [*texts, None, "", (0, texts[0])])
    return fit_quality(
        docs,
        create_local_dataframe(
            spark, [*enumerate(labels), *edge_case_labels], LABEL_SCHEMA
        ),
    )


def test_text_statistics_match_expected_values():
    stats = text_statistics(pa.array([None, "Ab 1 c.\nAb 1 c.\nlong$", "x"]))
    assert not stats[0].any()
    assert dict(zip(STATISTICS, stats[1])) == pytest.approx(
        {
            "capitals": 2 / 21,
            "digits": 2 / 21,
            "prose_signs": 2 / 21,
            "other_signs": 1 / 21,
            "white_space": 6 / 21,
            "log_words": np.log(8),
            "log_word_length": np.log1p(15 / 7),
            "short_words": 6 / 7,
            "distinct_words": 4 / 7,
            "commonest_word": 2 / 7,
            "repeated_pairs": 2 / 6,
            "repeated_phrases": 0,
            "log_line_words": np.log1p(7 / 3),
            "finished_lines": 2 / 3,
            "repeated_lines": 1 / 3,
        }
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 4))
    features = FourierFeatures.draw(
        np.zeros(4), np.ones(4), QualityConfig(20_000, bandwidth=1)
    ).of(points)[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        features @ features.T, np.exp(-squared_distances / 8), atol=0.03
    )


def test_aggregated_normal_equations_match_full_ridge_solution(model, training):
    texts, labels = training
    x = model.features.of(text_statistics(pa.array(texts)))
    expected = np.linalg.solve(
        x.T @ x + QualityConfig().penalty * np.eye(x.shape[1]), x.T @ labels
    )
    np.testing.assert_allclose(model.coefficients, expected, atol=1e-8)


def test_accuracy_on_held_out_texts(spark, model):
    texts, labels = examples(Random(2), 200)
    assert ((score_texts(spark, model, texts) >= 0.3) == labels).mean() >= 0.98


def test_scores_are_calibrated_to_noisy_labels(spark):
    rng = Random(3)
    texts, labels = examples(rng, 1600)
    noisy = [label if rng.random() < 0.8 else 1 - label for label in labels]
    model = fit_quality(
        make_documents(spark, texts),
        create_local_dataframe(spark, enumerate(noisy), LABEL_SCHEMA),
    )
    texts, labels = examples(rng, 400)
    scores = score_texts(spark, model, texts)
    assert (np.diff(model.chances) >= 0).all()
    assert np.bincount(labels, scores) / np.bincount(labels) == pytest.approx(
        [0.2, 0.8], abs=0.07
    )


def test_edge_case_texts_have_valid_scores(spark, model):
    scores = score_texts(
        spark, model, [*EDGE_CASE_TEXTS, generate_prose(Random(4), 30_000)]
    )
    assert list(scores[:3]) == [0, 0, 0] and ((scores >= 0) & (scores <= 1)).all()


@pytest.mark.parametrize(
    ("texts", "labels", "score"),
    [([], [], 1), (["a b"], [(0, 0)], 0), (["a b"], [(0, 1)], 1)],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, texts, labels, score):
    model = fit_quality(
        make_documents(spark, texts),
        create_local_dataframe(spark, labels, LABEL_SCHEMA),
    )
    assert list(score_texts(spark, model, ["c d e", None])) == [score, 0]
