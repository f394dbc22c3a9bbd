"""Test the license scan against a brute-force comparison of all blocks and templates."""

import re
from random import Random

import pytest

from riskframe.llm import licenses
from riskframe.llm.license_texts import PHRASES
from riskframe.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, ascii_lower
from tests.support import get_physical_plan


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_candidate_filters_preserve_all_matches(spark, percent):
    rng = Random(percent)

    def make_sentence(max_words):
        return (
            " ".join(
                f"w{int(rng.expovariate(0.15))}"
                for _ in range(rng.randint(1, max_words))
            )
            + "."
        )

    templates = {make_sentence(12): f"label{n}" for n in range(15)}
    blocks = [[make_sentence(40) for _ in range(rng.randint(0, 5))] for _ in range(60)]
    rows = sorted(
        scan_licenses(
            make_documents(spark, map("\n".join, blocks)), templates, percent=percent
        ).collect()
    )

    for row, texts in zip(rows, blocks, strict=True):
        pairs = [
            (n, set(words_of(b)), set(words_of(t)), templates[t])
            for n, b in enumerate(texts)
            for t in templates
        ]
        expected = [
            (n, label, len(b & t) / len(t))
            for n, b, t, label in pairs
            if 100 * len(b & t) >= percent * len(t)
        ]
        assert list(map(tuple, row.notices)) == sorted(expected)
    assert any(row.notices for row in rows)


def test_finds_all_phrase_occurrences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY cc\n\nby, cc cc by",
        "ALL rıghts reserved",
        "x " * 50_000 + "All_rights reserved",
    ]
    rows = sorted(scan_licenses(make_documents(spark, texts)).collect())
    for row, words in zip(rows, map(words_of, texts), strict=True):
        candidates = (
            (n, p.split(), label)
            for n in range(len(words))
            for p, label in PHRASES.items()
        )
        assert list(map(tuple, row.places)) == [
            (n, label) for n, p, label in candidates if words[n : n + len(p)] == p
        ]
        assert row.n_words == len(words)
    assert [len(row.places) for row in rows[-3:]] == [3, 0, 1]


def test_detects_wrapped_reworded_notice_per_row_without_python_udfs(
    spark, monkeypatch
):
    plans, materialize = [], licenses.materialize

    def materialize_spy(df, purpose):
        plans.append(get_physical_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(licenses, "materialize", materialize_spy)
    notice = (
        "Intro.\nRedistribution and use in source or binary form, with or without\n"
        "modification, are permitted provided that the following conditions are met:"
    )
    result = scan_licenses(
        make_documents(
            spark, [(1, notice), (1, notice), (1, "Under a license."), (None, None)]
        )
    )
    assert sorted(
        [notice[:2] for notice in row.notices] for row in result.collect()
    ) == [[], [], *[[(1, "bsd")]] * 2]
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(result)]),
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents(spark, [])).isEmpty()
