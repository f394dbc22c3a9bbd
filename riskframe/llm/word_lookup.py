"""Sharded join of a (word, ids) lookup table, which grows with the corpus, onto each chunk's vocabulary.

Each chunk sends its words as one packed request row per table shard. Responses preserve the request order,
so the words need not be shuffled back, and packing avoids shuffling a row per requested word.
"""

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, size, sort_array, struct

from riskframe.llm.chunks import Chunk, map_chunks
from riskframe.llm.packing import pack, unpack
from riskframe.llm.tasks import Columns, map_cogroups
from riskframe.llm.words import (
    build_list_array,
    lengths_to_offsets,
    texts_from_utf8,
    utf8_bytes,
)
from riskframe.runtime import materialize

# Approximate number of word lookups per shard, summed over all chunks.
WORDS_PER_SHARD = 400_000
_REQUEST_SCHEMA = "chunk long, shard long, lengths binary, spellings binary"
_RESPONSE_SCHEMA = "chunk long, shard long, lengths binary, ids binary"


def _assign_shards(chunk: Chunk) -> np.ndarray:
    word_bytes = chunk.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(crc32, word_bytes), np.int64, len(word_bytes))
        % chunk.row["n_shards"].as_py()
    )


def _build_requests(chunk: Chunk) -> Iterator[Columns]:
    shards = _assign_shards(chunk)
    order = np.argsort(shards, kind="stable")
    target_shards, starts = np.unique(shards[order], return_index=True)
    if len(target_shards):
        parts = [
            utf8_bytes(chunk.vocabulary.take(codes))
            for codes in np.split(order, starts[1:])
        ]
        lengths = [pack(np.diff(offsets)) for _, offsets in parts]
        yield [chunk.number] * len(target_shards), target_shards, lengths, [
            pack(data) for data, _ in parts
        ]


def _resolve_requests(questions: pa.Table, entries: pa.Table) -> Columns:
    lengths = [unpack(packed) for packed in questions["lengths"].to_pylist()]
    data = np.concatenate(
        [unpack(packed, np.uint8) for packed in questions["spellings"].to_pylist()]
    )
    requested_words = texts_from_utf8(data, lengths_to_offsets(np.concatenate(lengths)))
    token_ids = (
        entries["ids"]
        .combine_chunks()
        .take(pc.index_in(requested_words, entries["word"]))
    )
    responses = [
        token_ids.slice(start, len(part))
        for start, part in zip(lengths_to_offsets(list(map(len, lengths))), lengths)
    ]
    return (
        questions["chunk"].to_numpy(),
        questions["shard"].to_numpy(),
        [pack(ids.value_lengths().to_numpy()) for ids in responses],
        [pack(ids.flatten().to_numpy()) for ids in responses],
    )


def with_token_ids(chunks: DataFrame, table: DataFrame) -> DataFrame:
    """Attach lookup results for ``read_token_ids``. The materialized ``table`` must hold exactly the chunks' distinct words."""
    n_lookups = chunks.agg(F.sum(size("vocabulary"))).first()[0] or 0
    n_shards = n_lookups // WORDS_PER_SHARD + 1
    chunks = chunks.withColumn("n_shards", lit(n_shards))
    entries = table.withColumn("shard", F.crc32("word") % n_shards)
    requests = map_chunks(
        chunks.select("chunk", "vocabulary", "n_shards"),
        _build_requests,
        _REQUEST_SCHEMA,
    )
    responses = map_cogroups(
        requests, entries, "shard", _resolve_requests, _RESPONSE_SCHEMA
    )
    sorted_responses = sort_array(
        collect_list(struct("shard", "lengths", "ids"))
    ).alias("answers")
    return chunks.join(
        materialize(responses, "answers")
        .groupBy("chunk")
        .agg(sorted_responses)
        .hint("merge"),
        "chunk",
        "left",
    )


def read_token_ids(chunk: Chunk) -> pa.ListArray:
    """Return the token ids for each entry in the chunk's vocabulary."""
    responses = chunk.row["answers"].as_py() or ()
    parts = [
        build_list_array(unpack(response["ids"], np.int32), unpack(response["lengths"]))
        for response in responses
    ]
    ids_in_request_order = pa.chunked_array(
        parts, pa.list_(pa.int32())
    ).combine_chunks()
    return ids_in_request_order.take(
        np.argsort(np.argsort(_assign_shards(chunk), kind="stable"))
    )
