"""Test the toxicity GRU's gradients and held-out accuracy. The insults are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import gru
from riskframe.llm.labels import sample_texts
from riskframe.llm.toxicity import (
    WINDOW_WORDS,
    ToxicityConfig,
    Windows,
    fit_toxicity,
    toxicity_score,
)
from riskframe.llm.words import split_normalized_words
from riskframe.runtime import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_prose, word

LABEL_SCHEMA = "doc_id long, label int"


def insert_insults(rng, text):
    tokens = text.split(" ")
    for _ in range(rng.randint(2, 4)):
        tokens.insert(
            rng.randrange(len(tokens)), rng.choice(("Blorfish!", f"grunk{word(rng)}"))
        )
    return " ".join(tokens)


def score_texts(spark, model, texts):
    docs = make_documents(spark, texts)
    return [row[0] for row in docs.select(toxicity_score(docs, model)).collect()]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    texts = [
        (
            insert_insults(rng, generate_prose(rng, 15))
            if n % 5 == 0
            else generate_prose(rng, 15)
        )
        for n in range(500)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(510)] + [(0, 1), (1, None), (None, 1)]
    docs = make_documents(spark, [*texts, *EDGE_CASE_TEXTS[:3], (0, texts[0])])
    return fit_toxicity(
        docs,
        create_local_dataframe(spark, labels, LABEL_SCHEMA),
        ToxicityConfig(steps_per_pass=50),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    d_logits = rng.normal(size=4)
    gradients, d_inputs = gru.compute_logits(weights, inputs)[1](d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(gru.compute_logits(weights, inputs)[0] @ d_logits)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_windows_overlap_cover_all_words_and_respect_text_boundaries():
    words = split_normalized_words(
        pa.array(["a " * length for length in range(4 * WINDOW_WORDS)])
    )
    windows = Windows.over(words)
    covered = np.concatenate(
        [start + np.arange(size) for start, size in zip(windows.starts, windows.sizes)]
    )
    assert set(covered) == set(range(len(words.codes))) and len(covered) > len(
        words.codes
    )
    assert list(words.owners[covered]) == list(np.repeat(windows.texts, windows.sizes))


def test_accuracy_on_held_out_texts(spark, model):
    rng = Random(2)
    clean_texts = [generate_prose(rng, rng.randint(1, 80)) for _ in range(100)]
    scores = np.array(
        score_texts(
            spark,
            model,
            clean_texts + [insert_insults(rng, text) for text in clean_texts],
        )
    )
    assert (scores[:100] < 0.3).mean() >= 0.97 and (scores[100:] >= 0.3).mean() >= 0.97


def test_detects_unseen_spellings_at_end_of_long_text(spark, model):
    long_text = generate_prose(Random(3), 30_000)
    clean_score, toxic_score = score_texts(
        spark, model, [long_text, long_text + " GRUNKZZ, blorfishy grunkqx"]
    )
    assert clean_score < 0.3 <= toxic_score


def test_edge_case_scores_are_independent_of_batching(spark, model):
    scores = score_texts(spark, model, EDGE_CASE_TEXTS)
    assert scores[:3] == [0, 0, 0] and all(0 <= score < 0.3 for score in scores)
    unbatched_scores = [
        model.scores(pa.array([text], pa.string()))[0] for text in EDGE_CASE_TEXTS
    ]
    assert scores == pytest.approx(unbatched_scores, rel=1e-4)


@pytest.mark.parametrize(
    ("texts", "labels", "score"),
    [([], [], 0), (["a b"], [(9, 1)], 0), (["a b"], [(0, 1)], 1)],
)
def test_score_is_base_rate_with_fewer_than_two_classes(spark, texts, labels, score):
    model = fit_toxicity(
        make_documents(spark, texts),
        create_local_dataframe(spark, labels, LABEL_SCHEMA),
    )
    assert score_texts(spark, model, ["c", None]) == [score, 0]
    assert score_texts(spark, model, []) == []


def test_training_sample_respects_size_limits(spark):
    docs = make_documents(spark, ["a" * 10] * 400)
    labels = create_local_dataframe(
        spark, [(n, int(n < 20)) for n in range(400)], LABEL_SCHEMA
    )
    for max_texts, max_chars, n_clean in ((30, 10_000, 30), (300, 500, 50)):
        assert np.bincount(
            sample_texts(docs, labels, max_texts, max_chars)["label"]
        ).tolist() == [n_clean, 20]
