"""License notices in documents: exact phrases, and text blocks that contain most words of a template.

Blocks meet templates in an exact set-similarity join. Words are ordered from the rarest in the corpus to the
most frequent, so a block and a template that overlap enough share one of their first few words. Length and
position bounds remove most such pairs before their overlap is counted. Only built-in functions are used.
"""

import re
import string
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from riskframe.functions.columns import with_columns_no_pushdown, nested_literal
from riskframe.llm.license_texts import PHRASES, TEMPLATES
from riskframe.runtime import materialize, create_local_dataframe

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A block ends at an empty line, or where a line ends with a sentence. A wrapped notice stays whole.
BLOCK_END = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"
MAX_TEMPLATE_WORDS = 1_000_000
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _split_words(text: str) -> list[str]:
    words = re.findall(WORD, text.translate(_LOWERCASE_TABLE))
    if not words:
        raise ValueError(f"A phrase or template needs words, but {text!r} has none")
    return words


def _find_phrase_positions(words: Column, phrase: str, label: str) -> Column:
    """A (start, label) for every place where the phrase's words stand in a row."""
    wanted = _split_words(phrase)
    all_present = reduce(
        and_, (array_contains(words, word) for word in sorted(wanted, key=len)[::-1])
    )
    starts = F.filter(
        sequence(lit(0), F.size(words) - 1),
        lambda start: reduce(
            and_, (get(words, start + n) == word for n, word in enumerate(wanted))
        ),
    )
    return transform(
        when(all_present, starts).otherwise(array()),
        lambda start: struct(
            start.cast("long").alias("start"), lit(label).alias("label")
        ),
    )


def _scan_documents(
    docs: DataFrame, phrases: Mapping[str, str], vocabulary: list[str]
) -> DataFrame:
    """One pass over the texts. Of a block it keeps the template words, as positions in ``vocabulary``."""
    listed = nested_literal(vocabulary, "array<string>")

    def template_words(block: Column) -> Column:
        found = array_distinct(F.filter(block, lambda word: word.isin(vocabulary)))
        return transform(
            found, lambda word: array_position(listed, word).cast("int") - 1
        )

    text = coalesce(col("text").cast("string"), lit(""))
    blocks = F.split(
        translate(text, string.ascii_uppercase, string.ascii_lowercase), BLOCK_END
    )
    block_words = transform(
        blocks, lambda block: regexp_extract_all(block, lit(WORD), 0)
    )
    split = with_columns_no_pushdown(
        docs.select("doc_id", "text"), {"blocks": block_words}
    )
    words = col("words")
    places = flatten(
        array(
            *(
                _find_phrase_positions(words, phrase, label)
                for phrase, label in phrases.items()
            )
        )
    )
    return split.withColumn("words", flatten("blocks")).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        sort_array(places).alias("places"),
        transform("blocks", template_words).alias("blocks"),
    )


def _rank_by_frequency(blocks: DataFrame, n_words: int) -> list[int]:
    """The rank of each template word by the number of blocks that hold it, the rarest first."""
    held = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    rarest_first = sorted(range(n_words), key=lambda word: held.get(word, 0))
    return sorted(range(n_words), key=rarest_first.__getitem__)


def _join_templates(
    blocks: DataFrame, templates: list[tuple[str, list[int]]], percent: int
) -> DataFrame:
    """(row, block, label, containment) of all matches. Both sides are ascending lists of word ranks."""
    index = []
    for label, ranks in templates:
        needed = -(-percent * len(ranks) // 100)
        index += [
            (rank, n, label, ranks, needed)
            for n, rank in enumerate(ranks[: len(ranks) - needed + 1])
        ]
    schema = (
        "rank int, template_place int, label string, template array<int>, needed int"
    )
    prefixes = broadcast(create_local_dataframe(blocks.sparkSession, index, schema))
    least_needed = min(entry[-1] for entry in index)

    size, place, needed = F.size("ranks"), col("place"), col("needed")
    probes = blocks.where(size >= least_needed).select(
        "*",
        posexplode(F.slice("ranks", 1, size - least_needed + 1)).alias("place", "rank"),
    )
    long_enough = size >= needed
    early_enough = (
        least(size - place, F.size("template") - col("template_place")) >= needed
    )
    shared = array_intersect("ranks", "template")
    # A pair is counted at its rarest shared word only, so no shuffle is needed to remove repeats.
    verified = (F.size(shared) >= needed) & (array_min(shared) == col("rank"))
    matches = probes.join(prefixes, "rank").where(long_enough & early_enough & verified)
    return matches.select(
        "row",
        "block",
        "label",
        (F.size(shared) / F.size("template")).alias("containment"),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    percent: int = 90,
) -> DataFrame:
    """Find license phrases and notices in each row of (doc_id, text), repeated or not.

    Returns doc_id, n_words, places (the start word and label of every phrase) and notices (the number, label
    and containment of every block that holds at least ``percent`` of a template's distinct words). Words and
    blocks count from 0. A null text is empty, and a text without findings has two empty lists.
    """
    if not (0 < percent <= 100 and templates and phrases):
        raise ValueError(
            "Give a percentage from 1 to 100, and at least one template and one phrase"
        )
    template_words = [
        (label, set(_split_words(text))) for text, label in templates.items()
    ]
    if sum(len(words) for _, words in template_words) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"The templates have more than {MAX_TEMPLATE_WORDS:,} words")
    vocabulary = sorted(set().union(*(words for _, words in template_words)))

    read = materialize(_scan_documents(docs, phrases, vocabulary), "license-blocks")
    blocks = read.select("row", posexplode("blocks").alias("block", "words"))
    ranks = _rank_by_frequency(blocks, len(vocabulary))
    rank_column = nested_literal(ranks, "array<int>")
    rank_of = dict(zip(vocabulary, ranks))
    ranked = with_columns_no_pushdown(
        blocks, {"ranks": sort_array(transform("words", lambda n: rank_column[n]))}
    )
    ranked_templates = [
        (label, sorted(map(rank_of.get, words))) for label, words in template_words
    ]

    notice = struct("block", "label", "containment")
    matches = _join_templates(ranked.drop("words"), ranked_templates, percent)
    notices = matches.groupBy("row").agg(
        sort_array(collect_set(notice)).alias("notices")
    )
    return read.join(notices, "row", "left").select(
        "doc_id", "n_words", "places", coalesce("notices", array()).alias("notices")
    )
