"""Greedy string tiling of two token sequences, with rolling Karp-Rabin hashes."""

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

# Any large odd number works as the base of a polynomial hash modulo 2 ** 64.
_BASE = 0x100000001B3
_INVERSE_BASE = pow(_BASE, -1, 2**64)


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A sequence of 64-bit tokens with a mask marking those already covered by a tile."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens.astype(np.uint64)
        self.marked = np.zeros(len(tokens), bool)
        self.running = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            self.tokens * np.full(len(tokens), _BASE, np.uint64).cumprod(),
            out=self.running[1:],
        )
        self.unshift = np.full(len(tokens), _INVERSE_BASE, np.uint64).cumprod()

    def free_windows(self, length: int) -> tuple[list[int], list[int]]:
        """Return the start offsets and hashes of all windows that contain no marked token."""
        n_marked = np.concatenate([[0], self.marked.cumsum()])
        starts = np.flatnonzero(n_marked[length:] == n_marked[:-length])
        hashes = (self.running[starts + length] - self.running[starts]) * self.unshift[
            starts
        ]
        return starts.tolist(), hashes.tolist()


def _mark_matches(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> list[Tile]:
    spans_by_hash = defaultdict(deque)
    for start, window_hash in zip(*text.free_windows(length)):
        spans_by_hash[window_hash].append(slice(start, start + length))
    tiles = []
    for start, window_hash in zip(*pattern.free_windows(length)):
        pattern_span = slice(start, start + length)
        candidates = spans_by_hash[window_hash]
        if not candidates or pattern.marked[pattern_span].any():
            continue
        while candidates and text.marked[candidates[0]].any():
            candidates.popleft()
        for text_span in candidates:
            if not text.marked[text_span].any() and np.array_equal(
                pattern.tokens[pattern_span], text.tokens[text_span]
            ):
                pattern.marked[pattern_span] = text.marked[text_span] = True
                tiles.append(Tile(start, text_span.start, length))
                break
    return tiles


def greedy_tiles(
    pattern_tokens: np.ndarray, text_tokens: np.ndarray, min_length: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, breaking ties by pattern offset, then text offset."""
    pattern = _TokenSequence(pattern_tokens)
    text = _TokenSequence(text_tokens)

    def has_no_match(length: int) -> bool:
        hashes = set(pattern.free_windows(length)[1])
        return not hashes or hashes.isdisjoint(text.free_windows(length)[1])

    tiles = []
    lengths = range(min_length, min(len(pattern_tokens), len(text_tokens)) + 1)
    while lengths := lengths[: bisect_left(lengths, True, key=has_no_match)]:
        tiles += _mark_matches(pattern, text, lengths[-1])
        lengths = lengths[:-1]
    return tiles
