"""Shingle sets and their PartEnum signatures.

For sets with Jaccard similarity at least s, the symmetric difference is at most (1 - s) / s times the size
of the smaller set. For each size band, the hash space is partitioned into groups of three parts, and a set
gets one signature per pair of parts in a group. One differing element changes two of a group's signatures
and a second can change the third, so two similar sets share a known minimum number of signatures in the
smaller set's band.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from riskframe.llm.words import Words, mix_hashes, window_hashes

# Up to this set size, coarse parts would often be empty, and all empty parts match each other. The first
# band therefore uses the finest possible partition, with one shingle per part.
FIRST_BAND = 64
_PARTS = 3


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``width`` words is treated as a single shingle.
    """
    hashes = words.hashes()
    shingles, sets = window_hashes(hashes, width), []
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start < width:
            sets.append(window_hashes(hashes[start:stop], stop - start))
        else:
            sorted_shingles = np.sort(shingles[start : stop - width + 1])
            sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
    return sets


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width (``shingle_words``) and minimum Jaccard similarity (``percent``) for linking two texts."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100"
            )

    def bands(self, size: int) -> Iterator[int]:
        """Yield the upper bound of each band that can contain a set of this size or a smaller similar set."""
        upper_bound = FIRST_BAND
        while upper_bound < size:
            if 100 * upper_bound >= self.percent * size:
                yield upper_bound
            upper_bound += upper_bound // 2
        yield upper_bound

    def max_differences(self, smaller_size: int) -> int:
        return (100 - self.percent) * smaller_size // self.percent

    def sign(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """For each band, yield the set's signatures and the minimum number a similar set in that band shares."""
        size = len(shingles)
        for upper_bound in self.bands(size):
            if upper_bound == FIRST_BAND:
                yield shingles, -(-self.percent * size // 100)
                continue
            n_groups = 3 * self.max_differences(upper_bound) // 4 + 1
            part_sums = np.zeros(n_groups * _PARTS, np.uint64)
            np.add.at(
                part_sums,
                (shingles % np.uint64(len(part_sums))).view(np.int64),
                shingles,
            )
            pair_sums = (
                np.repeat(part_sums.reshape(-1, _PARTS).sum(axis=1), _PARTS) - part_sums
            )
            salts = np.arange(
                upper_bound << 32, (upper_bound << 32) + len(part_sums), dtype=np.uint64
            )
            max_differences = self.max_differences(min(size, upper_bound))
            max_mismatches = max_differences + min(max_differences, n_groups)
            yield mix_hashes(pair_sums + salts), len(part_sums) - max_mismatches
