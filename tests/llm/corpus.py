"""Small test corpora. All texts are synthetic, including the edge cases and the offensive examples."""

import re
import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskframe.runtime import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One\x0bTWO\x1cÉ",
    "?!",
    "nul\x00 😀 İK",
    "x" * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "label score row id chunk mark node words blocks seeds statistics fold leads coverage".split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de ki lo mu na pe ri so tu va we".split()


def word(rng: Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 2, 3))))


def words(rng: Random, count: int) -> list[str]:
    return [word(rng) for _ in range(count)]


def generate_prose(rng: Random, n_sentences: int) -> str:
    sentences = (
        " ".join(words(rng, rng.randint(4, 14))).capitalize()
        for _ in range(n_sentences)
    )
    return "".join(
        sentence + rng.choice((". ", ". ", ".\n")) for sentence in sentences
    ).strip()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def whitespace_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def make_documents(
    spark: SparkSession, texts: Iterable, num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from auto-numbered texts or (doc_id, text) pairs, adding ``CONFLICTING_COLUMNS``."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    df = create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(
        num_partitions
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
