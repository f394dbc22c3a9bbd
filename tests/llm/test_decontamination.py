"""Test greedy tiling against a naive reference, and detection of full, reordered and partial benchmark leaks."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import decontamination
from riskframe.llm.decontamination import LeakRule, drop_leaks, find_leaks
from riskframe.llm.tiling import greedy_tiles
from riskframe.runtime import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_prose, words

ITEM_SCHEMA = "item_id long, text string"
TOKENS_STRATEGY = st.lists(st.integers(1, 3), max_size=25)


def naive_greedy_tiling(pattern, text, min_length):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(i, j):
        mismatches = (
            n
            for n, (a, b) in enumerate(zip(pattern[i:], text[j:]))
            if a is None or a != b
        )
        return next(mismatches, min(len(pattern) - i, len(text) - j))

    while pattern and text:
        neg_length, i, j = min(
            (-match_length(i, j), i, j)
            for i in range(len(pattern))
            for j in range(len(text))
        )
        if -neg_length < min_length:
            break
        pattern[i : i - neg_length] = text[j : j - neg_length] = [None] * -neg_length
        tiles.append((i, j, -neg_length))
    return tiles


@settings(deadline=None, max_examples=300)
@given(TOKENS_STRATEGY, TOKENS_STRATEGY, st.integers(1, 4))
def test_greedy_tiles_match_naive_reference(pattern, text, min_length):
    assert greedy_tiles(
        np.array(pattern), np.array(text), min_length
    ) == naive_greedy_tiling(pattern, text, min_length)


@pytest.mark.parametrize("filter_cells", [1, decontamination.MAX_FILTER_CELLS])
def test_find_leaks_matches_all_pairs_tiling(spark, monkeypatch, filter_cells):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    rng = Random(4)
    rule = LeakRule(min_tile=3, percent=70, telling_tile=7)
    items, texts = (
        [rng.choices("abcd", k=rng.randint(0, max_length)) for _ in range(20)]
        for max_length in (16, 40)
    )
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            lengths = [
                length for *_, length in naive_greedy_tiling(item, text, rule.min_tile)
            ]
            if lengths and (
                100 * sum(lengths) >= rule.percent * len(item)
                or lengths[0] >= rule.telling_tile
            ):
                expected[doc_id, item_id] = (
                    sum(lengths) / len(item),
                    sorted(naive_greedy_tiling(item, text, 3)),
                )

    benchmark = create_local_dataframe(
        spark, enumerate(map(" ".join, items)), ITEM_SCHEMA
    )
    leaks = find_leaks(
        make_documents(spark, map(" ".join, texts)), benchmark, rule
    ).collect()
    assert (
        {row[:2]: (row.coverage, list(map(tuple, row.tiles))) for row in leaks}
        == expected
        != {}
    )


def test_drops_reordered_and_reformatted_leaks_and_keeps_clean_documents(spark):
    rng = Random(3)
    item = words(rng, 30)
    shuffled = " filler ".join(
        " ".join(item[start : start + 6]) for start in (24, 6, 18, 0, 12)
    )
    contaminated = [
        shuffled,
        generate_prose(rng, 20_000) + " " + ", ".join(item).upper(),
        " ".join(item[:13]),
        shuffled * 500,
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 300),
        " ".join(item[:8] * 9),
        " ".join(reversed(item)),
    ]
    docs = make_documents(
        spark, [*clean, *contaminated, (0, clean[0]), (len(clean), shuffled)]
    )
    benchmark = create_local_dataframe(
        spark,
        [(1, " ".join(item))] * 2 + [(2, None), (3, "one"), (None, clean[-3])],
        ITEM_SCHEMA,
    )

    assert find_leaks(docs, benchmark).count() == len(contaminated)
    decontaminated = drop_leaks(docs, benchmark)
    assert decontaminated.columns == docs.columns
    assert sorted(row.doc_id for row in decontaminated.collect()) == [
        0,
        *range(len(clean)),
    ]


def test_common_phrase_generates_no_candidate_pairs(spark, monkeypatch):
    join_inputs = []
    join_lookup = decontamination.join_lookup
    monkeypatch.setattr(
        decontamination,
        "join_lookup",
        lambda *args: join_inputs.append(args[0]) or join_lookup(*args),
    )
    phrase = "which of the following is true "
    items = [phrase + " ".join(f"i{item}w{n}" for n in range(8)) for item in range(50)]
    docs = make_documents(spark, [items[7], *(f"{phrase} {n}" for n in range(50))])
    leaks = find_leaks(
        docs, create_local_dataframe(spark, enumerate(items), ITEM_SCHEMA)
    ).collect()
    assert [row[:2] for row in leaks] == [(0, 7)] and join_inputs[-1].count() == 1


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a b c d")]), (["a b c d"], [])]
)
def test_empty_corpus_or_benchmark_has_no_leaks(spark, texts, items):
    assert find_leaks(
        make_documents(spark, texts), create_local_dataframe(spark, items, ITEM_SCHEMA)
    ).isEmpty()
