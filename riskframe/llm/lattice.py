"""Optimal subword segmentation: build a lattice with a join, then run Viterbi as an array aggregation.

A path is encoded as one array: its weight, followed by large negative entries that encode its pieces. Arrays
compare lexicographically. For a unigram model, the weight is the sum of the pieces' log-probabilities. For a
BPE model, it is the priorities of all merges within the pieces, in descending order. Greedy BPE applies the
highest-priority merge available, so its result is the maximum path and the same aggregation finds it exactly.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from riskframe.functions.columns import nested_literal
from riskframe.llm.pieces import POSITION_STEP, PieceModel
from riskframe.runtime import target_parallelism, create_local_dataframe

MAX_PIECES = 1 << 20
_MAX_CHARACTER_BYTES = 4
# A piece is encoded as this value minus its ID. Subtracting multiples of MAX_PIECES preserves piece order.
_RECORD_MARKER = -(1 << 60)


@dataclass(frozen=True)
class PieceTable:
    """A vocabulary of (piece, id, weight) rows, with fallback settings for out-of-vocabulary characters."""

    rows: Sequence[tuple[str, int, list[int]]]
    merges_pairs: bool
    unknown_weight: list[int]
    unknown_id: int
    byte_ids: list[int] | None = None

    @classmethod
    def of(cls, model: PieceModel) -> "PieceTable":
        unknown = model.unknown_weight, model.processor.unk_id()
        return cls(
            model.weighted_pieces(), model.merges_pairs, *unknown, model.byte_ids
        )

    @property
    def longest(self) -> int:
        return max(len(piece) for piece, _, _ in self.rows)

    def fallback(self, character: Column) -> Column:
        """Return the step for an out-of-vocabulary character, using byte fallback if available."""
        weight = nested_literal(self.unknown_weight, "array<long>")
        if not self.byte_ids:
            return array_append(weight, _RECORD_MARKER - self.unknown_id)
        byte_ids = nested_literal(self.byte_ids, "array<long>")
        encoded_pieces = []
        for byte_index in range(_MAX_CHARACTER_BYTES):
            byte = conv(
                substring(F.hex(character), 2 * byte_index + 1, 2), 16, 10
            ).cast("int")
            encoded_pieces.append(
                _RECORD_MARKER - byte_index * MAX_PIECES - byte_ids[byte]
            )
        return concat(
            weight, F.slice(array(*encoded_pieces), 1, octet_length(character))
        )

    def place(self, step: Column, start: Column) -> Column:
        """Offset a BPE step by its start position in the word, so ties resolve to the leftmost merge."""
        if not self.merges_pairs:
            return step
        shifted = (
            get(step, i) - start * POSITION_STEP
            for i in range(max(self.longest, _MAX_CHARACTER_BYTES))
        )
        return F.slice(array(*shifted), 1, size(step))

    def extend(self, path: Column, step: Column, has_merges: bool) -> Column:
        """Return the path extended by one step."""
        if not self.merges_pairs:
            encoded_pieces = (
                F.slice(entries, 2, size(entries)) for entries in (path, step)
            )
            return concat(array(path[0] + step[0]), *encoded_pieces)
        return (
            sort_array(concat(path, step), asc=False)
            if has_merges
            else concat(path, step)
        )


def _build_edges(words: DataFrame, table: PieceTable) -> DataFrame:
    """Build a lattice edge for each in-vocabulary substring and each single character."""
    if max(piece_id for _, piece_id, _ in table.rows) >= MAX_PIECES:
        raise ValueError(f"Found more than {MAX_PIECES:,} pieces")
    steps = [
        (piece, [*weight, _RECORD_MARKER - piece_id])
        for piece, piece_id, weight in table.rows
    ]
    pieces = create_local_dataframe(
        words.sparkSession, steps, "piece string, step array<long>"
    )
    end_index, lookback = col("last"), col("back")
    matched = (
        words.withColumn("last", explode(sequence(lit(0), length("word") - 1)))
        .withColumn(
            "back", explode(sequence(lit(0), least(end_index, lit(table.longest - 1))))
        )
        .withColumn("piece", col("word").substr(end_index - lookback + 1, lookback + 1))
        .join(broadcast(pieces), "piece", "left")
        .where(col("step").isNotNull() | (lookback == 0))
        .withColumn("step", coalesce("step", table.fallback(col("piece"))))
    )
    step = table.place(col("step"), (end_index - lookback).cast("long"))
    return matched.select(
        "word", struct(end_index, lookback, step.alias("step")).alias("edge")
    )


def _viterbi(
    edges: Column, extend_path: Callable[[Column, Column, bool], Column]
) -> Column:
    """Return the piece IDs of the best path. Edges must be sorted by end position, then by length.

    The accumulator holds the best path so far to the current character and the best paths to earlier
    characters, most recent first. A single-character edge is always the first to reach a new position.
    """

    def make_state(best_path: Column, previous_paths: Column) -> Column:
        return struct(best_path.alias("best"), previous_paths.alias("before"))

    def relax_edge(acc: Column, edge: Column) -> Column:
        next_state = make_state(
            extend_path(acc.best, edge.step, False), concat(array(acc.best), acc.before)
        )
        candidate = extend_path(acc.before[edge.back], edge.step, True)
        return when(edge.back == 0, next_state).otherwise(
            make_state(greatest(acc.best, candidate), acc.before)
        )

    initial_state = nested_literal(
        {"best": [0], "before": []}, "best array<long>, before array<array<long>>"
    )
    encoded_pieces = F.filter(
        aggregate(edges, initial_state, relax_edge).best,
        lambda entry: entry <= _RECORD_MARKER,
    )
    return transform(encoded_pieces, lambda entry: (-entry % MAX_PIECES).cast("int"))


def segment_words(words: DataFrame, table: PieceTable) -> DataFrame:
    """Return (word, ids) for each distinct ``word``. Words must not be null, empty or over 1,000 characters long.

    Only the words are shuffled: each word's edges are generated and grouped within its partition.
    """
    distinct_words = (
        words.select("word")
        .repartition(target_parallelism(words.sparkSession), "word")
        .distinct()
    )
    lattices = (
        _build_edges(distinct_words, table)
        .groupBy("word")
        .agg(collect_list("edge").alias("edges"))
    )
    return lattices.select(
        "word", _viterbi(sort_array("edges"), table.extend).alias("ids")
    )
