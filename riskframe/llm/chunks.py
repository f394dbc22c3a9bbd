"""Store a corpus as chunks of dictionary-encoded words, for jobs that join words to corpus-wide tables.

One row per word would be many times larger than the text, so each chunk looks up each distinct word or
n-gram only once. Chunks are bucketed, so joining the lookup results back does not shuffle the chunks.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from riskframe.llm.packing import pack, unpack
from riskframe.llm.tasks import Columns, as_valid_utf8, map_batches, text_slices
from riskframe.llm.words import Words
from riskframe.runtime import materialize_bucketed

_CHUNK_SCHEMA = "chunk long, n_words long, doc_ids array<long>, marks array<boolean>, lengths array<long>, codes binary"
# A chunk has fewer than 2 ** SLOT_BITS documents, and a partition has fewer than 2 ** _SEQUENCE_BITS chunks.
SLOT_BITS = 17
_SEQUENCE_BITS = 18
_MAX_DOCS_PER_CHUNK = 1 << (SLOT_BITS - 1)


@dataclass(frozen=True)
class Chunk:
    """Accessor for a stored chunk. ``row`` also includes any joined columns and may omit unused ones."""

    row: pa.StructScalar

    @cached_property
    def number(self) -> int:
        return self.row["chunk"].as_py()

    @property
    def doc_ids(self) -> pa.Array:
        return self.row["doc_ids"].values

    @property
    def marks(self) -> np.ndarray:
        return self.row["marks"].values.to_numpy(zero_copy_only=False)

    @property
    def vocabulary(self) -> pa.Array:
        return self.row["vocabulary"].values

    @property
    def vocabulary_hashes(self) -> np.ndarray:
        """Word hashes, which replace the vocabulary in chunks stored with ``spellings=False``."""
        return np.frombuffer(self.row["vocabulary_hashes"].as_py(), "<u8")

    @property
    def lengths(self) -> np.ndarray:
        return self.row["lengths"].values.to_numpy()

    @property
    def codes(self) -> np.ndarray:
        return unpack(self.row["codes"].as_py(), np.int32)

    @cached_property
    def words(self) -> Words:
        return Words(self.vocabulary, self.codes, self.lengths)


def _build_chunks(
    batches: Iterable[pa.RecordBatch],
    split: Callable[[pa.Array], Words],
    chunk_words: int,
) -> Iterator[tuple[list, list, Words]]:
    doc_ids, marks, parts = [], [], []
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            doc_ids += batch["doc_id"][row_slice].to_pylist()
            marks += batch["mark"][row_slice].to_pylist()
            parts.append(split(batch["text"][row_slice]))
            if (
                sum(len(part.codes) for part in parts) >= chunk_words
                or len(doc_ids) >= _MAX_DOCS_PER_CHUNK
            ):
                yield doc_ids, marks, Words.concatenate(parts)
                doc_ids, marks, parts = [], [], []
    if parts:
        yield doc_ids, marks, Words.concatenate(parts)


def store_chunks(
    docs: DataFrame,
    split: Callable[[pa.Array], Words],
    chunk_words: int,
    mark: Column | None = None,
    spellings: bool = True,
) -> DataFrame:
    """Store ``docs`` in chunks of about ``chunk_words`` words, with a boolean flag (``mark``) per document.

    If ``spellings`` is false, the vocabulary is stored as hashes, which are much cheaper to read than strings.
    """

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for chunk_id, (doc_ids, marks, words) in enumerate(
            _build_chunks(batches, split, chunk_words), first_id
        ):
            row = (
                chunk_id,
                len(words.codes),
                doc_ids,
                marks,
                words.lengths,
                pack(words.codes),
            )
            if spellings:
                vocabulary = pa.ListArray.from_arrays(
                    [0, len(words.vocabulary)], words.vocabulary
                )
            else:
                vocabulary = [words.vocabulary_hashes.astype("<u8").tobytes()]
            yield *([value] for value in row), vocabulary

    marked_docs = docs.select(
        col("doc_id").cast("long"),
        as_valid_utf8("text").alias("text"),
        coalesce(lit(mark), lit(False)).alias("mark"),
    )
    schema = _CHUNK_SCHEMA + (
        ", vocabulary array<string>" if spellings else ", vocabulary_hashes binary"
    )
    return materialize_bucketed(
        map_batches(marked_docs, encode_chunks, schema), "chunks", "chunk"
    )


def count_words(chunks: DataFrame) -> int:
    return chunks.agg(F.sum("n_words")).first()[0] or 0


def map_chunks(
    chunks: DataFrame, func: Callable[[Chunk], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk and return the rows it yields."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield from func(Chunk(row))

    return map_batches(chunks, process_batches, schema)
