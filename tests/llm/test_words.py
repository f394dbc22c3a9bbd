"""Test the array helpers against pure-Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.packing import pack, unpack
from riskframe.llm.tasks import slice_by_size
from riskframe.llm.words import Words, split_normalized_words, spaced_words
from tests.llm.corpus import whitespace_tokenize

TEXTS_STRATEGY = st.lists(
    st.none() | st.text(st.sampled_from("aB é\n\t\x1c\x00.😀"), max_size=12), max_size=6
)


def to_word_lists(words: Words) -> list[list[str]]:
    tokens = words.vocabulary.take(words.codes).to_pylist()
    return [tokens[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])]


@settings(deadline=None)
@given(TEXTS_STRATEGY, TEXTS_STRATEGY)
def test_concatenated_slices_match_full_tokenization(first, second):
    texts = pa.array(first + second, pa.string())
    parts = [spaced_words(texts[: len(first)]), spaced_words(texts[len(first) :])]
    assert to_word_lists(Words.concatenate(parts)) == [
        whitespace_tokenize(text) for text in first + second
    ]


def test_normalized_words_ignore_case_and_punctuation():
    texts = pa.array(["skipped", "“Élan”—it's 4U!", None, "…"])[1:]
    assert to_word_lists(split_normalized_words(texts)) == [
        ["élan", "it", "s", "4u"],
        [],
        [],
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 70_000), max_size=30))
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.uint64)), np.uint64).tolist() == numbers


def test_slice_by_size_covers_all_items_without_splitting_large_ones():
    assert slice_by_size(np.array([4, 4, 4, 50, 1]), 10) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
    assert slice_by_size(np.array([], int), 10) == []
