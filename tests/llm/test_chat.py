"""Tests for perspective rotation. All chat turns are synthetic."""

import re

from pyspark.sql.functions import lit

from riskframe.llm.chat import rotate_perspectives
from riskframe.runtime import create_local_dataframe
from tests.support import get_physical_plan, collect_by_key


def make_conversations(spark, rows):
    df = create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        dict.fromkeys(("perspective", "speaker", "piece", "size"), lit("extra"))
    )


def get_loss_span_texts(row):
    return [
        row.text[start:end].removesuffix("<|im_end|>") for start, end in row.loss_spans
    ]


def test_renders_each_participant_as_assistant(spark):
    turns = [
        (3, "ann", "Bye"),
        (0, "system", "Be brief"),
        (2, "bo", "Hé 😀"),
        (1, "ann", "Hi"),
        (4, "cy", "100%"),
    ]
    rotated = rotate_perspectives(
        make_conversations(spark, [(7, *turn) for turn in turns])
    )
    actual = collect_by_key(rotated, "perspective")
    assert actual["bo"].text == (
        "<|im_start|>system\nBe brief<|im_end|>\n"
        "<|im_start|>user name=ann\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHé 😀<|im_end|>\n"
        "<|im_start|>user name=ann\nBye<|im_end|>\n"
        "<|im_start|>user name=cy\n100%<|im_end|>\n"
    )
    loss_texts = {name: get_loss_span_texts(row) for name, row in actual.items()}
    assert loss_texts == {"ann": ["Hi", "Bye"], "bo": ["Hé 😀"], "cy": ["100%"]}
    assert (actual["ann"].n_turns, actual["ann"].n_loss_chars) == (
        5,
        5 + 2 * len("<|im_end|>"),
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(rotated)
    )


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, None, None),
        (1, 1, "b c", "y"),
        (1, 1, "a", "x" * 200_000),
        (1, 1, "b c", "y"),
    ]
    actual = rotate_perspectives(
        make_conversations(
            spark, [*rows, (2, 0, "system", "alone"), (None, 0, "a", "lost")]
        )
    )
    actual = collect_by_key(actual, "conv_id", "perspective")
    assert {key: get_loss_span_texts(row) for key, row in actual.items()} == {
        (1, "unknown"): [""],
        (1, "a"): ["x" * 200_000],
        (1, "b_c"): ["y"],
    }
    assert re.findall("name=(.*)", actual[1, "unknown"].text) == ["a", "b_c"]


def test_long_conversation_parts_concatenate_to_full_text(spark):
    df = make_conversations(
        spark, [(1, n, "late" if n == 99 else f"p{n % 2}", f"t{n}") for n in range(100)]
    )
    unsplit = collect_by_key(rotate_perspectives(df), "perspective")
    parts = sorted(rotate_perspectives(df, part_turns=8).collect())
    assert max(part.n_turns for part in parts) == 8
    for name, row in unsplit.items():
        assert (
            "".join(part.text for part in parts if part.perspective == name) == row.text
        )


def test_splits_tied_turns_across_parts_without_data_loss(spark):
    df = make_conversations(spark, [(1, 5, "a", f"t{n}") for n in range(300)] * 2)
    parts = rotate_perspectives(df, part_turns=10).collect()
    assert max(part.n_turns for part in parts) < 30
    assert sorted(
        text for part in parts for text in get_loss_span_texts(part)
    ) == sorted(f"t{n}" for n in range(300))


def test_empty_input_returns_no_rows(spark):
    assert rotate_perspectives(make_conversations(spark, [])).isEmpty()
