"""Document toxicity scoring with a recurrent network over overlapping word windows.

Each word's features are its embedding, its mean character embedding, and the label evidence for the word
and its character n-grams. Labels are per document rather than per window, so both training and scoring
compute a document's odds as the sum of the odds of its top-k windows.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg

from riskframe.llm import gru
from riskframe.llm.evidence import N_CHANNELS, EvidenceLexicon, fit_evidence
from riskframe.llm.labels import clean_labels, sample_texts
from riskframe.llm.signatures import shingle_sets
from riskframe.llm.tasks import map_texts, release_memory, text_slices
from riskframe.llm.words import (
    Words,
    lengths_to_offsets,
    split_normalized_words,
    utf8_bytes,
)
from riskframe.runtime import materialize

WINDOW_WORDS = 24
WINDOW_STRIDE = 16
TOP_K_WINDOWS = 4
_EMBEDDING_DIM = 4
_WINDOWS_PER_BATCH = 1024
_FOLDS = 5
_TEXTS_PER_BATCH = 48
_LEARNING_RATE = 0.02
# Embeddings have many parameters and would overfit the sample at the full learning rate.
_EMBEDDING_LEARNING_RATE = 0.001


@dataclass(frozen=True)
class ToxicityConfig:
    """Training settings. ``max_texts`` and ``max_chars`` limit the training sample size per label."""

    max_texts: int = 3000
    max_chars: int = 8_000_000
    embedded_words: int = 2000
    hidden_units: int = 12
    passes: int = 3
    steps_per_pass: int = 150
    seed: int = 42


@dataclass(frozen=True)
class Windows:
    """The text index, start offset and word count of each sliding window."""

    texts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def over(cls, words: Words) -> "Windows":
        """Build windows that cover every word. Each text's last window is aligned to the end of the text."""
        max_starts = np.maximum(words.lengths - WINDOW_WORDS, 0)
        counts = np.where(words.lengths > 0, -(-max_starts // WINDOW_STRIDE) + 1, 0)
        texts = np.repeat(np.arange(len(counts)), counts)
        local_starts = np.minimum(
            (np.arange(len(texts)) - lengths_to_offsets(counts)[texts]) * WINDOW_STRIDE,
            max_starts[texts],
        )
        return cls(
            texts,
            words.offsets[texts] + local_starts,
            np.minimum(words.lengths, WINDOW_WORDS)[texts],
        )

    def codes(
        self, words: Words, window_ids: np.ndarray, shifts: np.ndarray | int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word codes of the given windows, shaped (step, window), and a mask of non-padding steps.

        Shifts are clipped to the text. Padding each end gives the network a state after every word, in both directions.
        """
        texts = self.texts[window_ids]
        sizes = self.sizes[window_ids]
        steps = np.arange(-1, WINDOW_WORDS + 1)[:, None]
        starts = (self.starts[window_ids] + shifts).clip(
            words.offsets[texts], words.offsets[texts + 1] - sizes
        )
        mask = (steps >= 0) & (steps < sizes)
        return words.codes[starts + steps * mask], mask

    def batches(self) -> list[np.ndarray]:
        window_ids = np.arange(len(self.texts))
        return [
            window_ids[start : start + _WINDOWS_PER_BATCH]
            for start in window_ids[::_WINDOWS_PER_BATCH]
        ]

    def worst(self, scores: np.ndarray, n_texts: int) -> np.ndarray:
        """Return the indices of each text's top-k windows by score, shaped (rank, text) and padded with -1."""
        ranked = np.lexsort((-scores, self.texts))
        rank = np.arange(len(ranked)) - np.searchsorted(self.texts, self.texts)
        in_top_k = rank < TOP_K_WINDOWS
        top_windows = np.full((TOP_K_WINDOWS, n_texts), -1)
        top_windows[rank[in_top_k], self.texts[in_top_k]] = ranked[in_top_k]
        return top_windows


def _embed(
    weights: gru.Weights, rows: np.ndarray, word_strings: pa.Array
) -> np.ndarray:
    data, offsets = utf8_bytes(word_strings)
    char_sums = np.add.reduceat(
        weights["characters"].T.take(data, axis=1), offsets[:-1], axis=1
    )
    return np.hstack(
        [weights["words"][rows], (char_sums / np.diff(offsets)).T], dtype=np.float32
    )


@dataclass(frozen=True)
class ToxicityModel:
    """If training lacked either class, ``weights`` is None and every text with words gets the base rate ``share``."""

    share: float
    weights: gru.Weights | None = None
    embedded: pd.Index | None = None
    evidence: EvidenceLexicon | None = None

    def scores(self, texts: pa.Array) -> np.ndarray:
        words = split_normalized_words(texts)
        if self.weights is None or not len(words.codes):
            return np.where(words.lengths > 0, self.share, 0.0)
        rows = self.embedded.get_indexer(words.vocabulary_hashes)
        inputs = np.hstack(
            [_embed(self.weights, rows, words.vocabulary), self.evidence.of(words)]
        )
        windows, logits = Windows.over(words), []
        for batch in windows.batches():
            codes, mask = windows.codes(words, batch)
            logits.append(
                gru.compute_logits(
                    self.weights, inputs.take(codes, axis=0) * mask[..., None]
                )[0]
            )
        logits = np.concatenate(logits).astype(float)
        top_logits = np.append(logits, -np.inf)[windows.worst(logits, len(texts))]
        # Correct for the class prior, since training batches were balanced.
        return gru.sigmoid(
            np.logaddexp.reduce(top_logits) + np.log(self.share / (1 - self.share))
        )


class _Trainer:
    """Runs gradient descent on each document's top-k windows, which are reselected before every pass."""

    def __init__(
        self, words: Words, labels: np.ndarray, config: ToxicityConfig
    ) -> None:
        self.words = words
        self.labels = labels
        self.recipe = config
        self.rng = np.random.default_rng(config.seed)
        self.windows = Windows.over(words)
        self.folds = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
        self.evidence, self.out_of_fold = fit_evidence(words, labels, self.folds)
        frequent_codes = np.argsort(-np.bincount(words.codes), kind="stable")[
            : config.embedded_words
        ]
        self.embedded = pd.Index(words.vocabulary_hashes[frequent_codes])
        self.rows = self.embedded.get_indexer(words.vocabulary_hashes)
        self.weights = gru.init_weights(
            2 * _EMBEDDING_DIM + N_CHANNELS, config.hidden_units, self.rng
        ) | {
            "words": np.zeros((len(frequent_codes) + 1, _EMBEDDING_DIM), np.float32),
            "characters": np.zeros((256, _EMBEDDING_DIM), np.float32),
        }

    def _evidence_in(self, window_ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return self.out_of_fold[self.folds[self.windows.texts[window_ids]], codes]

    def _worst_windows(self, by_network: bool) -> np.ndarray:
        embeddings = _embed(self.weights, self.rows, self.words.vocabulary)
        scores = []
        for batch in self.windows.batches():
            codes, mask = self.windows.codes(self.words, batch)
            evidence = self._evidence_in(batch, codes)
            if by_network:
                inputs = np.dstack([embeddings[codes], evidence]) * mask[..., None]
                scores.append(gru.compute_logits(self.weights, inputs)[0])
            else:
                scores.append(evidence.sum(axis=2).max(axis=0))
        return self.windows.worst(np.concatenate(scores), len(self.labels))

    def _jittered(self, window_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shift each window so its highest-evidence word falls on a random step, to avoid positional bias."""
        codes, _ = self.windows.codes(self.words, window_ids)
        peak_steps = self._evidence_in(window_ids, codes).sum(axis=2).argmax(axis=0)
        return self.windows.codes(
            self.words,
            window_ids,
            peak_steps - self.rng.integers(WINDOW_WORDS, size=len(window_ids)),
        )

    def _gradients(self, top_windows: np.ndarray, labels: np.ndarray) -> gru.Weights:
        """Compute the gradients of the mean log loss for a batch of texts, given their top-k windows."""
        is_valid = top_windows >= 0
        codes, mask = self._jittered(top_windows[is_valid])
        word_strings = self.words.vocabulary.take(codes[mask])
        rows = self.rows[codes[mask]]
        inputs = np.zeros((*codes.shape, 2 * _EMBEDDING_DIM + N_CHANNELS), np.float32)
        evidence = self._evidence_in(top_windows[is_valid], codes)[mask]
        inputs[mask] = np.hstack([_embed(self.weights, rows, word_strings), evidence])

        logits = np.full(top_windows.shape, -np.inf, np.float32)
        logits[is_valid], backpropagate = gru.compute_logits(self.weights, inputs)
        errors = (
            gru.sigmoid(np.logaddexp.reduce(logits)) - labels.astype(np.float32)
        ) / len(labels)
        gradients, d_inputs = backpropagate((gru.softmax(logits) * errors)[is_valid])

        d_words, d_chars = np.hsplit(d_inputs[mask][:, : 2 * _EMBEDDING_DIM], 2)
        data, offsets = utf8_bytes(word_strings)
        sizes = np.diff(offsets)
        np.add.at(gradients["words"], rows, d_words)
        for column, d_per_byte in zip(gradients["characters"].T, d_chars.T / sizes):
            column += np.bincount(data, np.repeat(d_per_byte, sizes), minlength=256)
        return gradients

    def train(self, base_rate: float) -> ToxicityModel:
        optimizer = gru.Adam(self.weights)
        rates = dict.fromkeys(self.weights, _LEARNING_RATE) | dict.fromkeys(
            ("words", "characters"), _EMBEDDING_LEARNING_RATE
        )
        by_label = [np.flatnonzero(self.labels == label) for label in (0, 1)]
        n_steps = self.recipe.passes * self.recipe.steps_per_pass
        for pass_index in range(self.recipe.passes):
            top_windows = self._worst_windows(by_network=pass_index > 0)
            for _ in range(self.recipe.steps_per_pass):
                batch = np.concatenate(
                    [
                        self.rng.choice(texts, _TEXTS_PER_BATCH // 2)
                        for texts in by_label
                    ]
                )
                decay = 1 - optimizer.n_steps / n_steps
                gradients = self._gradients(top_windows[:, batch], self.labels[batch])
                optimizer.step(
                    gradients, {name: rate * decay for name, rate in rates.items()}
                )
        return ToxicityModel(base_rate, self.weights, self.embedded, self.evidence)


def _deduplicate_by_minhash(texts: pa.Array) -> list[int]:
    """Return the index of the first text for each word 5-gram MinHash, so duplicates do not leak across folds."""
    first_by_minhash = {}
    for batch in text_slices(texts):
        for text_index, shingles in enumerate(
            shingle_sets(split_normalized_words(texts[batch]), 5), batch.start
        ):
            if len(shingles):
                first_by_minhash.setdefault(shingles[0], text_index)
    return list(first_by_minhash.values())


def train_on_texts(
    texts: pa.Array, labels: np.ndarray, base_rate: float, config: ToxicityConfig
) -> ToxicityModel:
    """Fit the network to a sample. ``base_rate`` is the fraction of toxic texts in the full corpus."""
    unique_indices = _deduplicate_by_minhash(texts)
    if len(set(labels[unique_indices])) < 2:
        return ToxicityModel(base_rate)
    texts = texts.take(unique_indices)
    words = Words.concatenate(
        [split_normalized_words(texts[batch]) for batch in text_slices(texts)]
    )
    release_memory()
    return _Trainer(words, labels[unique_indices], config).train(base_rate)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Train on a bounded sample of the (doc_id, text) rows that have a match in ``labels`` (doc_id, label).

    Null labels and texts are ignored and duplicate ids count once. With no labels, every text scores 0.
    """
    matched_labels = materialize(
        clean_labels(labels).join(docs.select("doc_id").distinct(), "doc_id"), "labels"
    )
    base_rate = matched_labels.agg(avg("label")).first()[0] or 0.0
    sample = sample_texts(docs, matched_labels, config.max_texts, config.max_chars)
    model = train_on_texts(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), base_rate, config
    )
    release_memory()
    return model


def toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    """Return the probability that ``docs.text``, of any length, is toxic. Texts that are null or have no words score 0."""
    return map_texts(docs, lambda texts: pa.array(model.scores(texts)), "double")
