"""Score words and their character n-grams as evidence for a label, using smoothed log-odds ratios."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.compute as pc

from riskframe.llm.words import Words, utf8_bytes

NGRAM_BYTES = (4, 5, 6, 8)
N_CHANNELS = 1 + len(NGRAM_BYTES)
_WORD_CHANNEL = len(NGRAM_BYTES)
_VOCAB_BATCH_SIZE = 20_000
_PRIOR_TEXTS = 6
_MIN_DOC_FREQ = 2
_MIN_LOG_ODDS = 0.5


def _extract_keys(
    words: Words, channel: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a channel's keys (word hashes or fixed-length n-grams) and the vocabulary index of each."""
    for start in range(0, len(words.vocabulary), _VOCAB_BATCH_SIZE):
        vocab_batch = words.vocabulary.slice(start, _VOCAB_BATCH_SIZE)
        vocab_ids = np.arange(start, start + len(vocab_batch), dtype=np.int32)
        if channel == _WORD_CHANNEL:
            yield words.vocabulary_hashes[vocab_ids], vocab_ids
            continue
        data, offsets = utf8_bytes(
            pc.binary_join_element_wise(" ", vocab_batch, " ", "")
        )
        byte_windows = np.ndarray(
            len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
        )
        sizes = np.diff(offsets)
        ngram_size = NGRAM_BYTES[channel]
        in_bounds = np.repeat(offsets[1:], sizes) - np.arange(len(data)) >= ngram_size
        yield byte_windows[in_bounds] & np.uint64(256**ngram_size - 1), np.repeat(
            vocab_ids, sizes
        )[in_bounds]


def _match_keys(
    words: Words, channel: int, known_keys: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Look up the vocabulary's keys in ``known_keys`` and return each match's position and vocabulary index."""
    matched_positions, matched_vocab_ids = [], []
    for keys, vocab_ids in _extract_keys(words, channel):
        positions = known_keys.get_indexer(keys).astype(np.int32)
        matched_positions.append(positions[positions >= 0])
        matched_vocab_ids.append(vocab_ids[positions >= 0])
    return np.concatenate(matched_positions), np.concatenate(matched_vocab_ids)


def _frequent_keys(words: Words, channel: int, doc_freqs: np.ndarray) -> pd.Index:
    """Return the keys that reach ``_MIN_DOC_FREQ``, given each vocabulary entry's document frequency."""
    counts = np.minimum(doc_freqs, _MIN_DOC_FREQ).astype(np.int64)
    repeated = np.concatenate(
        [
            np.repeat(keys, counts[vocab_ids])
            for keys, vocab_ids in _extract_keys(words, channel)
        ]
    )
    repeated.sort()
    shifted = repeated[_MIN_DOC_FREQ - 1 :]
    return pd.Index(
        np.unique(shifted[shifted == repeated[: len(shifted)]], return_counts=True)[0]
    )


def _log_odds(counts: np.ndarray, base_rate: float) -> np.ndarray:
    """Compute each key's smoothed log-odds ratio against ``base_rate`` from its per-label counts.

    To suppress noise, scores are reduced by ``_MIN_LOG_ODDS`` and clipped at 0, and rare keys score 0.
    """
    odds = (counts[1] + _PRIOR_TEXTS * base_rate) / (
        counts[0] + _PRIOR_TEXTS * (1 - base_rate)
    )
    scores = np.log(odds * (1 - base_rate) / base_rate) - _MIN_LOG_ODDS
    return np.where(counts[1] >= _MIN_DOC_FREQ, scores.clip(0), 0).astype(np.float32)


@dataclass(frozen=True)
class EvidenceLexicon:
    """Per-channel scores for the keys associated with the positive label."""

    strengths: list[pd.Series]

    def of(self, words: Words) -> np.ndarray:
        """Return the maximum evidence score for each vocabulary entry, with one column per channel."""
        max_scores = np.zeros((N_CHANNELS, len(words.vocabulary)), np.float32)
        for channel, key_scores in enumerate(self.strengths):
            positions, vocab_ids = _match_keys(words, channel, key_scores.index)
            np.maximum.at(
                max_scores[channel], vocab_ids, key_scores.to_numpy()[positions]
            )
        return max_scores.T


def fit_evidence(
    words: Words, labels: np.ndarray, folds: np.ndarray
) -> tuple[EvidenceLexicon, np.ndarray]:
    """Return a lexicon fitted on all texts, and out-of-fold scores of shape (fold, vocabulary entry, channel).

    Training on the out-of-fold scores lets a network learn how reliable the evidence is on unseen texts.
    """
    vocab_size = len(words.vocabulary)
    n_folds = folds.max() + 1
    doc_freqs = np.zeros((n_folds, 2, vocab_size), np.float32)
    for fold, label, codes in zip(
        folds, labels, np.split(words.codes, words.offsets[1:-1])
    ):
        # NumPy increments a repeated index only once, so each word counts once per document.
        doc_freqs[fold, label, codes] += 1
    base_rate = float((doc_freqs[:, 1].sum() + 1) / (doc_freqs.sum() + 2))

    strengths = []
    out_of_fold = np.zeros((n_folds, N_CHANNELS, vocab_size), np.float32)
    for channel in range(N_CHANNELS):
        keys = _frequent_keys(words, channel, doc_freqs[:, 1].sum(axis=0))
        positions, vocab_ids = _match_keys(words, channel, keys)
        counts = np.zeros((n_folds, 2, len(keys)), np.float32)
        for fold_label in np.ndindex(n_folds, 2):
            np.add.at(counts[fold_label], positions, doc_freqs[fold_label][vocab_ids])
        total = counts.sum(axis=0)
        for fold in range(n_folds):
            np.maximum.at(
                out_of_fold[fold, channel],
                vocab_ids,
                _log_odds(total - counts[fold], base_rate)[positions],
            )
        key_scores = pd.Series(_log_odds(total, base_rate), keys)
        strengths.append(key_scores[key_scores > 0])
    return EvidenceLexicon(strengths), out_of_fold.mT
