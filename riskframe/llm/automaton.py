"""A weighted finite-state automaton with failure (backoff) arcs and vectorized traversal."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

ROOT = 0
BOS_TOKEN = 0
_LANE_TOKENS = 64


class Arcs:
    """Index of arcs by source state and token. Arcs from ``ROOT`` must come first, ordered by token.

    Most states have a single arc, so one arc per state is stored in an array for direct lookup and any
    overflow arcs are stored in a hash index.
    """

    def __init__(
        self, sources: np.ndarray, tokens: np.ndarray, n_states: int, n_tokens: int
    ) -> None:
        self._tokens, self._n_tokens = tokens, n_tokens
        arc_ids = np.arange(n_tokens, len(sources), dtype=np.int32)
        sources = sources[n_tokens:].astype(np.intp)
        self._at_hand = np.full(n_states, -1, np.int32)
        self._at_hand[sources] = arc_ids
        overflow_indices = np.flatnonzero(self._at_hand.take(sources) != arc_ids)
        sources = sources.take(overflow_indices)
        arc_ids = arc_ids.take(overflow_indices)
        self._has_others = np.zeros(n_states, bool)
        self._has_others[sources] = True
        self._index = pd.Index(sources * n_tokens + tokens.take(arc_ids))
        self._indexed = np.append(arc_ids, -1)

    def find(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the arc ID for each (state, token) pair, or -1 if there is no matching arc."""
        arc_ids = np.where(states == ROOT, tokens, self._at_hand.take(states))
        misses = np.flatnonzero(self._tokens.take(arc_ids) != tokens)
        arc_ids[misses] = -1
        misses = misses.compress(self._has_others.take(states.take(misses)))
        positions = self._index.get_indexer(
            states.take(misses) * self._n_tokens + tokens.take(misses)
        )
        arc_ids[misses] = self._indexed.take(positions)
        return arc_ids


@dataclass(frozen=True)
class BackoffAutomaton:
    """Weighted automaton whose states represent contexts of at most ``memory`` tokens.

    A state with no arc for a token backs off to a shorter context and adds a backoff weight. ``arcs`` returns
    indices into ``arc_weights`` and ``arc_targets``. ``ROOT`` has an arc for every token. ``BOS_TOKEN`` marks the
    start of a text: it resets the state to ``ROOT`` with no backoff weight and follows its arc from there.
    """

    memory: int
    arcs: Arcs
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state and return the next states and accumulated transition weights."""
        states = np.where(tokens == BOS_TOKEN, ROOT, states)
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        for _ in range(self.memory + 1):
            arc_ids = self.arcs.find(states.take(pending), tokens.take(pending))
            hits = np.flatnonzero(arc_ids >= 0)
            matched, arc_ids, pending = (
                pending.take(hits),
                arc_ids.take(hits),
                pending.compress(arc_ids < 0),
            )
            weights[matched] += self.arc_weights.take(arc_ids)
            states[matched] = self.arc_targets.take(arc_ids)
            unmatched_states = states.take(pending)
            weights[pending] += self.failure_weights.take(unmatched_states)
            states[pending] = self.failure_targets.take(unmatched_states)
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the weight of each token in a left-to-right traversal.

        The sequence is split into fixed-size chunks (lanes) that are processed in lockstep. Each lane starts
        ``memory`` tokens early, so it reaches exactly the same state as a sequential traversal would.
        """
        n_lanes = -(-len(tokens) // _LANE_TOKENS)
        padded_tokens = np.full(
            self.memory + n_lanes * _LANE_TOKENS, BOS_TOKEN, tokens.dtype
        )
        padded_tokens[self.memory : self.memory + len(tokens)] = tokens
        states = np.full(n_lanes, ROOT, np.int64)
        weights = np.empty((self.memory + _LANE_TOKENS, n_lanes))
        for offset in range(self.memory + _LANE_TOKENS):
            states, weights[offset] = self.step(
                states, padded_tokens[offset::_LANE_TOKENS][:n_lanes].copy()
            )
        return weights[self.memory :].T.ravel()[: len(tokens)]
