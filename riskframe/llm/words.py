"""Vectorized word splitting and hashing for batches of texts. A null text has no words."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_ASCII_SYMBOLS_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = hashes ^ (hashes >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def extend_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one element."""
    return mix_hashes(prefix_hashes * _HASH_STEP + next_hashes)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive elements."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count]
    for shift in range(1, width):
        windows = extend_hashes(windows, hashes[shift : shift + count])
    return windows


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes in ascending order, their original indices, and a mask of first occurrences.

    Sorting values is much faster than argsort, so the indices are packed into the lowest bits.
    The result is nearly sorted, which makes the exact sort that follows cheap.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        exact_order = np.argsort(sorted_hashes, kind="stable")
        order = order[exact_order]
        sorted_hashes = sorted_hashes[exact_order]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return sorted_hashes, order, is_first


def dense_rank_hashes(order: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each hash, given the output of ``sort_hashes``."""
    ranks = np.empty(len(order), np.int32)
    ranks[order] = is_first.astype(np.int32).cumsum(dtype=np.int32) - 1
    return ranks


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashes in ascending order, their first-occurrence indices, and the inverse indices."""
    sorted_hashes, order, is_first = sort_hashes(hashes)
    first_indices = np.flatnonzero(is_first)
    return (
        sorted_hashes.take(first_indices),
        order.take(first_indices),
        dense_rank_hashes(order, is_first),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and their offsets."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. This is the inverse of ``utf8_bytes``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of consecutive texts: text ``i`` has the next ``lengths[i]`` of ``vocabulary[codes]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def encode(cls, words: pa.Array, lengths: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    @classmethod
    def concatenate(cls, parts: Sequence["Words"]) -> "Words":
        merged = pa.concat_arrays(
            [part.vocabulary for part in parts]
        ).dictionary_encode()
        starts = lengths_to_offsets([len(part.vocabulary) for part in parts])
        code_mapping = merged.indices.to_numpy()
        codes = np.concatenate(
            [code_mapping[start:][part.codes] for start, part in zip(starts, parts)]
        )
        return cls(
            merged.dictionary, codes, np.concatenate([part.lengths for part in parts])
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, in order."""
        return self.vocabulary_hashes[self.codes]


def non_empty_parts(parts: pa.ListArray) -> Words:
    """Encode the non-empty strings of each list as the words of one text."""
    words = parts.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    text_indices = pc.list_parent_indices(parts).to_numpy()[is_non_empty]
    return Words.encode(
        words.filter(is_non_empty), np.bincount(text_indices, minlength=len(parts))
    )


def spaced_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split texts on ASCII whitespace."""
    return non_empty_parts(
        pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, so that case and punctuation are ignored."""
    data, offsets = utf8_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SYMBOL_PATTERN, " ")
    )
    return non_empty_parts(
        pc.ascii_split_whitespace(
            texts_from_utf8(_ASCII_SYMBOLS_TO_SPACE[data], offsets)
        )
    )
