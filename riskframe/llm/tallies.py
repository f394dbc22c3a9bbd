"""Corpus-wide totals for the hashed keys of every chunk.

Each chunk pre-aggregates its counts and emits one packed request row per hash range. A task sums one range
and returns each chunk's totals in request order, so keys are only shuffled once. A key appears at most once
per chunk regardless of its frequency, and the number of ranges scales to keep each range small.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, lit, sort_array, struct

from riskframe.llm.chunks import Chunk, map_chunks
from riskframe.llm.packing import pack, unpack
from riskframe.llm.tasks import Columns, map_groups
from riskframe.llm.words import distinct_hashes, lengths_to_offsets
from riskframe.runtime import materialize

KEYS_PER_RANGE = 1_000_000
_SUMMARY_COLUMNS = ("total", "n_seen", "n_once", "n_twice")
_REQUEST_SCHEMA = "hash_range long, chunk long, keys binary, counts binary"
_RESPONSE_SCHEMA = "hash_range long, chunk long, totals binary, " + ", ".join(
    f"{name} long" for name in _SUMMARY_COLUMNS
)


@dataclass(frozen=True)
class Totals:
    """Corpus-wide totals for a chunk's keys, one row per count type. Each key is owned by exactly one chunk."""

    counts: np.ndarray
    owned: np.ndarray


def _aggregate_hash_range(questions: pa.Table) -> Columns:
    """Sum the counts in one hash range and return one response per requesting chunk.

    Each key is owned by the lowest-numbered chunk containing it, so ownership is deterministic across retries.
    """
    questions = questions.sort_by("chunk")
    chunk_keys = [
        np.cumsum(unpack(deltas, np.uint64)) for deltas in questions["keys"].to_pylist()
    ]
    offsets = lengths_to_offsets([len(keys) for keys in chunk_keys])
    _, first_indices, key_indices = distinct_hashes(np.concatenate(chunk_keys))
    packed_counts = questions["counts"].to_pylist()
    counts = np.hstack(
        [
            unpack(part).reshape(-1, len(keys))
            for part, keys in zip(packed_counts, chunk_keys)
        ]
    )
    owned = np.zeros(len(key_indices), np.int64)
    owned[first_indices] = 1
    totals = np.vstack(
        [
            *(
                np.bincount(key_indices, row).astype(np.int64)[key_indices]
                for row in counts
            ),
            owned,
        ]
    )

    owned_totals = totals[0] * owned
    summary = [
        np.add.reduceat(x, offsets[:-1])
        for x in (owned_totals, owned_totals > 0, owned_totals == 1, owned_totals == 2)
    ]
    responses = [pack(part) for part in np.hsplit(totals, offsets[1:-1])]
    return (
        questions["hash_range"].to_numpy(),
        questions["chunk"].to_numpy(),
        responses,
        *summary,
    )


def aggregate_counts(
    chunks: DataFrame,
    count: Callable[[Chunk], tuple[np.ndarray, np.ndarray]],
    n_keys: int,
) -> DataFrame:
    """Sum counts across all chunks and materialize the responses.

    ``count`` returns a chunk's distinct 64-bit keys in ascending order, and one row of counts per count
    type. ``n_keys`` estimates the total number of keys emitted by all chunks.
    """
    range_width = np.uint64((2**64 - 1) // (n_keys // KEYS_PER_RANGE + 1))

    def build_requests(chunk: Chunk) -> Iterator[Columns]:
        keys, counts = count(chunk)
        if len(keys):
            ranges, starts = np.unique(keys // range_width, return_index=True)
            deltas = [
                pack(np.diff(part, prepend=np.uint64(0)))
                for part in np.split(keys, starts[1:])
            ]
            yield ranges, [chunk.number] * len(ranges), deltas, list(
                map(pack, np.hsplit(counts, starts[1:]))
            )

    requests = map_chunks(chunks, build_requests, _REQUEST_SCHEMA)
    return materialize(
        map_groups(requests, ["hash_range"], _aggregate_hash_range, _RESPONSE_SCHEMA),
        "totals",
    )


def summarize(responses: DataFrame) -> Row:
    """Summarize the first count type: its total and the number of keys with a count > 0, == 1 and == 2."""
    return responses.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in _SUMMARY_COLUMNS)
    ).first()


def with_totals(chunks: DataFrame, responses: DataFrame, col_name: str) -> DataFrame:
    """Attach each chunk's packed totals as column ``col_name``, for use by ``read_totals``."""
    sorted_totals = sort_array(collect_list(struct("hash_range", "totals")))["totals"]
    return chunks.join(
        responses.groupBy("chunk").agg(sorted_totals.alias(col_name)).hint("merge"),
        "chunk",
        "left",
    )


def read_totals(chunk: Chunk, col_name: str, n_count_types: int) -> Totals:
    """Unpack the totals for a chunk's keys, in the order the chunk emitted them."""
    parts = [
        unpack(part).reshape(n_count_types + 1, -1)
        for part in chunk.row[col_name].as_py() or ()
    ]
    rows = np.hstack([np.zeros((n_count_types + 1, 0), np.int64), *parts])
    return Totals(rows[:-1], rows[-1] > 0)
