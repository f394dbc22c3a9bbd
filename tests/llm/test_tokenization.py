"""Test token IDs against the SentencePiece library and brute-force search, and check round-trip decoding."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from riskframe.llm import word_lookup
from riskframe.llm.lattice import PieceTable, segment_words
from riskframe.llm.pieces import MAX_WORD_BYTES, PieceModel
from riskframe.llm.tokenization import decode_tokens, encode_documents
from riskframe.runtime import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_prose
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def test_token_ids_match_sentencepiece_and_round_trip(spark, model, monkeypatch):
    monkeypatch.setattr(word_lookup, "WORDS_PER_SHARD", 300)
    rng = Random(5)
    alphabets = ["ab ", "elt  ", " \n\r;)-=", "的一是梦龘 ", "привет ", "a1😀\x00é𝔘 "]
    texts = [
        *EDGE_CASE_TEXTS,
        "é" * MAX_WORD_BYTES + "а" * 2 * MAX_WORD_BYTES,
        "def f(x):\n\treturn x ** 2  # <s> <0x41> internationalization",
        *(" " * count + "x" + " " * count for count in range(1, 50)),
        *(
            "".join(rng.choices(alphabet, k=rng.randint(1, 60)))
            for alphabet in alphabets * 30
        ),
        generate_prose(rng, 3000),
    ]
    encoded_df = encode_documents(make_documents(spark, texts), model, round_trip=True)
    rows = sorted(
        encoded_df.withColumn("text", decode_tokens(col("token_ids"), model)).collect()
    )

    assert [row.text for row in rows] == [text or "" for text in texts]
    for row in rows:
        assert row.n_tokens == len(row.token_ids)
        assert model.processor.decode(row.token_ids) == row.text == row.decoded_text
        if all(len(word.encode()) <= MAX_WORD_BYTES for word in row.text.split()):
            assert row.token_ids == model.processor.encode(row.text)


def test_unigram_model_selects_most_likely_segmentation(spark):
    rng = Random(1)
    pieces = sorted(
        {
            "a",
            "b",
            *("".join(rng.choices("ab", k=rng.randint(2, 4))) for _ in range(12)),
        }
    )
    scores = [-rng.randint(10**6, 10**7) for _ in pieces] + [-(10**8)]
    table = PieceTable(
        [(p, n, [scores[n]]) for n, p in enumerate(pieces)],
        False,
        scores[-1:],
        len(pieces),
    )
    vocabulary = [*pieces, "?"]

    def get_best_score(word):
        candidates = (
            score + get_best_score(word[len(p) :])
            for p, score in zip(vocabulary, scores)
            if word.startswith(p)
        )
        return max(candidates, default=0)

    words = {"".join(rng.choices("aaabbb?", k=rng.randint(1, 11))) for _ in range(80)}
    segmented_df = segment_words(
        create_local_dataframe(spark, zip(words), "word string"), table
    )
    ids_by_word = dict(segmented_df.collect())
    assert ids_by_word.keys() == words
    for word, ids in ids_by_word.items():
        assert "".join(vocabulary[n] for n in ids) == word and sum(
            scores[n] for n in ids
        ) == get_best_score(word)
    assert "Python" not in get_physical_plan(segmented_df)


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    hello_ids = model.processor.encode("hello")
    lead_byte_id = model.byte_ids[0xC3]
    id_lists = [None, [], [1, *hello_ids, None, -1, 10**6, 2], [lead_byte_id]]
    df = create_local_dataframe(spark, zip(id_lists), "ids array<int>")
    assert [
        row[0] for row in df.select(decode_tokens(col("ids"), model)).collect()
    ] == [None, "", "hello", "�"]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a"), (1, "a"), (None, "")]])
def test_encode_returns_one_row_per_input_row(spark, model, rows):
    actual = (
        encode_documents(make_documents(spark, rows), model)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, len(text or "")) for doc_id, text in rows
    )
