"""Test automaton scores against a reference implementation of Kneser-Ney smoothing."""

from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from riskframe.llm import language_model, tallies
from riskframe.llm.automaton import Arcs
from riskframe.llm.language_model import score_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, whitespace_tokenize

BEGIN, END = " begin", " end"


class KneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.weights = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.weights[length] = Counter(
                ngram[1:] for ngram in self.weights[length + 1]
            )
        self.followers, self.discounts = {}, {}
        for length, weights in self.weights.items():
            freqs = Counter(weights.values())
            self.discounts[length] = (
                freqs[1] / (freqs[1] + 2 * freqs[2]) if freqs[1] and freqs[2] else 0.75
            )
            for ngram, weight in weights.items():
                self.followers.setdefault(ngram[:-1], []).append(weight)

    def grams(self, text):
        tokens = [BEGIN] * (self.order - 1) + whitespace_tokenize(text) + [END]
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.weights[1]) + 1)
        if not (next_counts := self.followers.get(ngram[:-1])):
            return self.chance(ngram[1:])
        discount = self.discounts[len(ngram)]
        discounted_count = max(self.weights[len(ngram)][ngram] - discount, 0)
        return (
            discounted_count + discount * len(next_counts) * self.chance(ngram[1:])
        ) / sum(next_counts)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_recursive_kneser_ney(spark, monkeypatch, order):
    monkeypatch.setattr(tallies, "KEYS_PER_RANGE", 500)
    rng = Random(order)
    sizes = [*(rng.randint(1, 40) for _ in range(60)), 700, 900, 1100]
    texts = EDGE_CASE_TEXTS * 2 + [
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(n)) for n in sizes
    ]
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 3]
    model = KneserNey(train_texts, order)
    counts = Counter(
        token for text in train_texts for token in [*whitespace_tokenize(text), END]
    )

    rows = sorted(
        score_documents(
            make_documents(spark, texts), col("doc_id") % 3 == 0, order
        ).collect()
    )

    assert len(rows) == len(texts)
    for doc_id, (row, text) in enumerate(zip(rows, texts)):
        freqs = [counts[token] for token in [*whitespace_tokenize(text), END]]
        assert row[:5] == (
            doc_id,
            doc_id % 3 == 0,
            len(freqs),
            sum(map(bool, freqs)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(log10((n + 1) / (counts.total() + len(counts) + 1)) for n in freqs)
        )
        assert row.score == pytest.approx(
            sum(log10(model.chance(ngram)) for ngram in model.grams(text))
        )
    context = model.grams(train_texts[-1])[5][:-1]
    assert sum(
        model.chance((*context, token)) for token in [*counts, "unknown"]
    ) == pytest.approx(1)


def test_hashes_words_once_and_scores_long_chunks_correctly(spark, monkeypatch):
    store_chunks = language_model.store_chunks
    stored_dfs = []

    def store_chunks_spy(*args, **kwargs):
        stored_dfs.append(store_chunks(*args, **kwargs))
        return stored_dfs[-1]

    monkeypatch.setattr(language_model, "store_chunks", store_chunks_spy)
    rng = Random(1)
    texts = [
        " ".join(f"w{rng.randrange(40)}" for _ in range(n))
        for n in (32_765, 0, 40_000, 3)
    ]
    model = KneserNey(texts, 3)

    rows = sorted(
        score_documents(make_documents(spark, texts).coalesce(1), lit(False)).collect()
    )

    assert "vocabulary" not in stored_dfs[0].columns
    expected = [
        sum(log10(model.chance(ngram)) for ngram in model.grams(text)) for text in texts
    ]
    assert [row.score for row in rows] == pytest.approx(expected, rel=1e-10)


def test_arc_lookup_finds_exactly_the_existing_arcs():
    pairs = [(0, 0), (0, 1), (0, 2), (1, 2), (3, 1), (3, 0), (3, 2), (4, 0), (4, 2)]
    arcs = Arcs(*np.array(pairs).T, n_states=5, n_tokens=3)
    queries = [(state, token) for state in range(5) for token in range(3)]
    assert arcs.find(*np.array(queries).T).tolist() == [
        pairs.index(pair) if pair in pairs else -1 for pair in queries
    ]


def test_scores_are_zero_without_training_rows(spark):
    scores = score_documents(
        make_documents(spark, [(1, "a b"), (1, "a b"), (None, None)]), lit(True)
    ).collect()
    assert Counter(row[:7] for row in scores) == {
        (1, True, 3, 0, 0, 0, 0): 2,
        (None, True, 1, 0, 0, 0, 0): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert score_documents(make_documents(spark, []), lit(False)).isEmpty()
