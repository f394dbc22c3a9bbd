"""Character, word and line statistics that separate prose from low-quality text in any alphabetic language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.words import (
    Words,
    non_empty_parts,
    spaced_words,
    utf8_bytes,
    window_hashes,
)

_PROSE_PUNCTUATION = ".,;:'\"-()"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "prose_signs": _PROSE_PUNCTUATION,
    "other_signs": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
    "white_space": string.whitespace,
}
_SHORT_WORD_LENGTH = 3
_HASH_BITS = 40

STATISTICS = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "repeated_pairs",
    "repeated_phrases",
    "log_line_words",
    "finished_lines",
    "repeated_lines",
)


def _safe_ratio(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return counts / np.maximum(totals, 1)


def _mean_per_text(items: Words, vocabulary_values: pa.Array) -> np.ndarray:
    """Return the mean value of each text's items, given one value per vocabulary entry."""
    values = vocabulary_values.to_numpy(zero_copy_only=False)[items.codes]
    return _safe_ratio(
        np.bincount(items.owners, values, len(items.lengths)), items.lengths
    )


def _key_frequency_stats(
    text_indices: np.ndarray, keys: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct key count and the count of its most frequent key."""
    pairs, counts = np.unique(text_indices << _HASH_BITS | keys, return_counts=True)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, pairs >> _HASH_BITS, counts)
    return np.bincount(pairs >> _HASH_BITS, minlength=n_texts), max_counts


def _repeated_ngram_ratio(items: Words, width: int) -> np.ndarray:
    """Return the fraction of each text's n-grams of size ``width`` that duplicate an earlier one."""
    keys = window_hashes(items.codes.astype(np.uint64), width) % np.uint64(
        1 << _HASH_BITS
    )
    text_indices = items.owners[: len(keys)]
    same_text = text_indices == items.owners[width - 1 :]
    n_distinct, _ = _key_frequency_stats(
        text_indices[same_text], keys[same_text].astype(np.int64), len(items.lengths)
    )
    n_ngrams = np.maximum(items.lengths - width + 1, 0)
    return _safe_ratio(n_ngrams - n_distinct, n_ngrams)


def _byte_class_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    class_by_byte = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, characters in enumerate(_BYTE_CLASSES.values()):
        class_by_byte[list(characters.encode())] = class_id
    data, offsets = utf8_bytes(texts)
    class_ids = class_by_byte[data]
    counts = (
        np.diff(np.flatnonzero(class_ids == i).searchsorted(offsets))
        for i in range(len(_BYTE_CLASSES))
    )
    return {
        name: _safe_ratio(count, np.diff(offsets))
        for name, count in zip(_BYTE_CLASSES, counts)
    }


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. Ratios with a zero denominator are 0."""
    words = spaced_words(texts)
    lines = non_empty_parts(pc.split_pattern(texts.fill_null(""), "\n"))
    n_distinct, max_counts = _key_frequency_stats(words.owners, words.codes, len(texts))
    stats = _byte_class_ratios(texts) | {
        "log_words": np.log1p(words.lengths),
        "log_word_length": np.log1p(
            _mean_per_text(words, pc.utf8_length(words.vocabulary))
        ),
        "short_words": _mean_per_text(
            words, pc.less_equal(pc.utf8_length(words.vocabulary), _SHORT_WORD_LENGTH)
        ),
        "distinct_words": _safe_ratio(n_distinct, words.lengths),
        "commonest_word": _safe_ratio(max_counts, words.lengths),
        "repeated_pairs": _repeated_ngram_ratio(words, 2),
        "repeated_phrases": _repeated_ngram_ratio(words, 5),
        "log_line_words": np.log1p(_safe_ratio(words.lengths, lines.lengths)),
        "finished_lines": _mean_per_text(
            lines, pc.match_substring_regex(lines.vocabulary, r"[.!?…。][\"'”»)]?\s*$")
        ),
        "repeated_lines": _repeated_ngram_ratio(lines, 1),
    }
    return np.column_stack([stats[name] for name in STATISTICS])
