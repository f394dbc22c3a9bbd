"""Document scoring with an interpolated Kneser-Ney n-gram model, evaluated as a backoff automaton.

The model is trained on all training texts without pruning, so it grows with the corpus and stays distributed.
Each chunk of documents fetches the counts of its own n-grams, builds the part of the automaton reachable
from its texts, and traverses it. N-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, when

from riskframe.llm.automaton import BOS_TOKEN, ROOT, Arcs, BackoffAutomaton
from riskframe.llm.chunks import Chunk, map_chunks, store_chunks
from riskframe.llm.tallies import (
    Totals,
    read_totals,
    summarize,
    aggregate_counts,
    with_totals,
)
from riskframe.llm.tasks import Columns, shuffle_cleanup
from riskframe.llm.words import (
    distinct_hashes,
    extend_hashes,
    dense_rank_hashes,
    lengths_to_offsets,
    mix_hashes,
    sort_hashes,
    spaced_words,
)
from riskframe.runtime import materialize_with_cleanup

_EOS_TOKEN = 1
_N_SPECIAL_TOKENS = 2
_DEFAULT_DISCOUNT = 0.75
_HASH_BATCH_SIZE = 1 << 15
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)

# Count types per n-gram. Highest-order n-grams have only _WEIGHT, and only unigrams have _OCCURS.
#   _WEIGHT     raw count at the highest order, otherwise the continuation count (distinct preceding words)
#   _FOLLOWERS  number of distinct following words
#   _OUTFLOW    sum of _WEIGHT over the n-grams formed by appending a following word
#   _OCCURS     raw count
_WEIGHT, _FOLLOWERS, _OUTFLOW, _OCCURS = range(4)


@dataclass(frozen=True)
class _Stream:
    """A chunk's tokens, with BOS and EOS around each text, and the start offset of each text."""

    tokens: np.ndarray
    starts: np.ndarray
    is_training: np.ndarray
    token_hashes: np.ndarray

    @classmethod
    def of_chunk(cls, chunk: Chunk) -> "_Stream":
        offsets = lengths_to_offsets(chunk.lengths + _N_SPECIAL_TOKENS)
        tokens = np.full(offsets[-1], _N_SPECIAL_TOKENS, np.int32)
        tokens[offsets[:-1]], tokens[offsets[1:] - 1] = BOS_TOKEN, _EOS_TOKEN
        tokens[tokens == _N_SPECIAL_TOKENS] = chunk.codes + _N_SPECIAL_TOKENS
        is_training = np.repeat(~chunk.marks, chunk.lengths + _N_SPECIAL_TOKENS) & (
            tokens != BOS_TOKEN
        )
        special_token_hashes = mix_hashes(
            np.arange(1, _N_SPECIAL_TOKENS + 1, dtype=np.uint64)
        )
        return cls(
            tokens,
            offsets[:-1],
            is_training,
            np.concatenate([special_token_hashes, chunk.vocabulary_hashes]),
        )

    def hashes(self, length: int) -> np.ndarray:
        """Hash the n-gram ending at each token, left-padding with BOS_TOKEN at the start of a text."""
        hashes = np.empty(len(self.tokens), np.uint64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            overlap = min(start, length - 1)
            tokens = self.tokens[start - overlap : start + _HASH_BATCH_SIZE]
            batch_hashes = unigram_hashes = self.token_hashes.take(tokens)
            for _ in range(length - 1):
                batch_hashes = extend_hashes(np.roll(batch_hashes, 1), unigram_hashes)
                batch_hashes[tokens == BOS_TOKEN] = self.token_hashes[BOS_TOKEN]
            hashes[start : start + _HASH_BATCH_SIZE] = batch_hashes[overlap:]
        return hashes


class _NGrams:
    """A stream's distinct n-grams of one length, sorted by hash. Properties are computed on demand."""

    def __init__(self, stream: _Stream, length: int) -> None:
        self._stream = stream
        self._are_words = length == 1
        hashes = stream.token_hashes if self._are_words else stream.hashes(length)
        sorted_hashes, self._order, self._is_first = sort_hashes(hashes)
        self.keys = sorted_hashes.compress(self._is_first)

    @property
    def places(self) -> np.ndarray:
        """The end position of each n-gram's first occurrence, or the token ID for unigrams."""
        return self._order.compress(self._is_first)

    @property
    def ending_at(self) -> np.ndarray:
        """The index of the n-gram ending at each stream position."""
        ranks = dense_rank_hashes(self._order, self._is_first)
        return ranks.take(self._stream.tokens) if self._are_words else ranks

    @property
    def in_training(self) -> np.ndarray:
        """The count of each n-gram in the training texts."""
        stream = self._stream
        counts = self._stream.is_training
        if self._are_words:
            counts = np.bincount(
                stream.tokens[counts], minlength=len(stream.token_hashes)
            )
        cumulative_counts = (
            counts.take(self._order).astype(np.int32).cumsum(dtype=np.int32)
        )
        return np.diff(
            cumulative_counts.compress(np.roll(self._is_first, -1)), prepend=np.int32(0)
        )


def _read_ngram_totals(chunk: Chunk, length: int, order: int) -> Totals:
    last_count_type = (
        _WEIGHT if length == order else _OCCURS if length == 1 else _OUTFLOW
    )
    return read_totals(chunk, f"totals_{length}", last_count_type + 1)


def _count_ngrams(
    chunk: Chunk, length: int, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the chunk's partial n-gram counts. Each (n+1)-gram contributes only in the chunk that owns it."""
    stream = _Stream.of_chunk(chunk)
    ngrams = _NGrams(stream, length)
    if length == order:
        return ngrams.keys, ngrams.in_training[None]
    totals = _read_ngram_totals(chunk, length + 1, order)
    owned_indices = np.flatnonzero(totals.owned & (totals.counts[_WEIGHT] > 0))
    positions = _NGrams(stream, length + 1).places.take(owned_indices)
    ngram_ids = ngrams.ending_at
    histories = ngram_ids.take(positions - 1).astype(np.intp)
    counts = np.zeros((_OUTFLOW + 1, len(ngrams.keys)), np.int64)
    np.add.at(counts[_WEIGHT], ngram_ids.take(positions), 1)
    np.add.at(counts[_FOLLOWERS], histories, 1)
    np.add.at(counts[_OUTFLOW], histories, totals.counts[_WEIGHT].take(owned_indices))
    return ngrams.keys, (
        np.vstack([counts, ngrams.in_training]) if length == 1 else counts
    )


class _NGramLevel(NamedTuple):
    """The n-grams of one length. ``histories`` and ``suffixes`` index their (n-1)-gram prefixes and suffixes."""

    last_tokens: np.ndarray
    histories: np.ndarray
    suffixes: np.ndarray
    counts: np.ndarray


def _unigram_counts(chunk: Chunk, stream: _Stream, order: int) -> np.ndarray:
    """Return corpus-wide unigram counts, indexed by token ID."""
    return _read_ngram_totals(chunk, 1, order).counts.take(
        distinct_hashes(stream.token_hashes)[2], axis=1
    )


def _build_levels(
    chunk: Chunk, stream: _Stream, unigram_counts: np.ndarray, order: int
) -> Iterator[_NGramLevel]:
    """Yield the unigram level ordered by token ID, then each higher-order level sorted by hash."""
    root_indices = np.zeros(len(stream.token_hashes), np.int32)
    yield _NGramLevel(
        np.arange(len(root_indices), dtype=np.int32),
        root_indices,
        root_indices,
        unigram_counts,
    )
    lower_order_ids = stream.tokens
    for length in range(2, order + 1):
        ngrams = _NGrams(stream, length)
        positions = ngrams.places
        links = (
            stream.tokens.take(positions),
            lower_order_ids.take(positions - 1),
            lower_order_ids.take(positions),
        )
        lower_order_ids = ngrams.ending_at if length < order else None
        del ngrams, positions
        yield _NGramLevel(*links, _read_ngram_totals(chunk, length, order).counts)


def _build_automaton(
    levels: Iterable[_NGramLevel], summaries: Sequence[Row]
) -> BackoffAutomaton:
    """Build a backoff automaton with a state per lower-order n-gram and an arc per n-gram seen in training."""
    order = len(summaries)
    # State IDs for n-grams of length k start at state_offsets[k].
    state_offsets = [ROOT, ROOT + 1]
    n_followers = np.array([summaries[0].n_seen])
    history_totals = np.array([summaries[0].total])
    probs = np.array([1 / (summaries[0].n_seen + 1)])
    sources = []
    tokens = []
    weights = []
    targets = []
    failure_weights = []
    failure_targets = [np.int32([ROOT])]
    for length, ((last_tokens, histories, suffixes, counts), summary) in enumerate(
        zip(levels, summaries), 1
    ):
        discount = _estimate_discount(summary)
        denominator = np.maximum(history_totals, 1)
        backoff_mass = np.where(
            history_totals > 0, discount * n_followers / denominator, 1.0
        )
        discounted_probs = np.maximum(counts[_WEIGHT] - discount, 0) / denominator.take(
            histories
        )
        probs = discounted_probs + backoff_mass.take(histories) * probs.take(suffixes)
        failure_weights.append(np.log10(backoff_mass))

        arc_ngrams = np.flatnonzero((counts[_WEIGHT] > 0) | (length == 1))
        sources.append(state_offsets[length - 1] + histories.take(arc_ngrams))
        tokens.append(last_tokens.take(arc_ngrams))
        weights.append(np.log10(probs.take(arc_ngrams)))
        if length < order:
            targets.append(state_offsets[length] + arc_ngrams.astype(np.int32))
            failure_targets.append(state_offsets[length - 1] + suffixes)
            n_followers = counts[_FOLLOWERS]
            history_totals = counts[_OUTFLOW]
            start_state = state_offsets[length] + np.argmax(last_tokens == BOS_TOKEN)
            state_offsets.append(state_offsets[length] + len(last_tokens))
        else:
            targets.append(state_offsets[length - 1] + suffixes.take(arc_ngrams))

    weights[0][BOS_TOKEN], targets[0][BOS_TOKEN] = 0, start_state
    arcs = Arcs(
        np.concatenate(sources),
        np.concatenate(tokens),
        state_offsets[-1],
        len(tokens[0]),
    )
    return BackoffAutomaton(
        order - 1,
        arcs,
        *map(np.concatenate, (weights, targets, failure_weights, failure_targets)),
    )


def _estimate_discount(summary: Row) -> float:
    """Return Ney's discount estimate from the counts of counts n1 and n2, or the default if either is zero."""
    n1, n2 = summary.n_once, summary.n_twice
    return n1 / (n1 + 2 * n2) if n1 and n2 else _DEFAULT_DISCOUNT


def _score_chunk(
    chunk: Chunk, summaries: Sequence[Row], train_tokens: int
) -> Iterator[Columns]:
    order = len(summaries)
    stream = _Stream.of_chunk(chunk)
    tokens = stream.tokens
    starts = stream.starts
    unigram_counts = _unigram_counts(chunk, stream, order)
    automaton = _build_automaton(
        _build_levels(chunk, stream, unigram_counts, order), summaries
    )
    raw_counts = unigram_counts[_OCCURS]
    add_one_log_probs = np.log10(
        (raw_counts + 1) / (train_tokens + summaries[0].n_seen + 1)
    )
    add_one_log_probs[BOS_TOKEN] = 0
    yield (
        chunk.doc_ids,
        chunk.marks,
        chunk.lengths + 1,
        np.add.reduceat((raw_counts > 0).take(tokens), starts),
        np.full(len(starts), train_tokens),
        np.add.reduceat(add_one_log_probs.take(tokens), starts),
        np.add.reduceat(automaton.traverse(tokens), starts),
    )


def _count_tokens(chunks: DataFrame) -> tuple[int, int]:
    """Return the total token count and the training token count."""
    texts = chunks.select(inline(arrays_zip("lengths", "marks")))
    n_tokens = col("lengths") + 1
    totals = texts.agg(F.sum(n_tokens), F.sum(when(~col("marks"), n_tokens))).first()
    return totals[0] or 0, totals[1] or 0


def score_documents(
    docs: DataFrame, held_out: Column, order: int = 3, chunk_words: int = 1_000_000
) -> DataFrame:
    """Train an n-gram model of the given ``order`` on rows that are not ``held_out``, then score every row.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one EOS token is appended. All out-of-vocabulary
    words map to a single unknown token. Returns one row per input (doc_id, text) row, including duplicates:
    doc_id, held_out, n_tokens, n_known (seen in training), train_tokens, base_score (log10 probability under
    add-one smoothed unigrams), score (log10 probability under the model) and perplexity.

    A null text is treated as empty, so only its EOS token is scored; a null ``held_out`` is treated as false.
    Without training rows, every token is unknown and both scores are 0. Training texts are scored in-sample,
    so compare held-out texts only with each other.
    """
    if order < 2:
        raise ValueError("The order must be at least 2")

    def build_scores() -> DataFrame:
        chunks = store_chunks(
            docs, spaced_words, chunk_words, held_out, spellings=False
        )
        n_tokens, train_tokens = _count_tokens(chunks)
        count_input = chunks
        score_input = chunks
        summaries = []
        for length in range(order, 0, -1):
            totals = aggregate_counts(
                count_input,
                partial(_count_ngrams, length=length, order=order),
                n_tokens,
            )
            summaries.insert(0, summarize(totals))
            count_input = with_totals(chunks, totals, f"totals_{length}")
            score_input = with_totals(score_input, totals, f"totals_{length}")
        scores = map_chunks(
            score_input,
            partial(_score_chunk, summaries=summaries, train_tokens=train_tokens),
            _SCORES_SCHEMA,
        )
        return scores.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )

    with shuffle_cleanup(docs.sparkSession):
        return materialize_with_cleanup(docs.sparkSession, build_scores, "model-scores")
