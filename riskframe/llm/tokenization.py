"""SentencePiece encoding and decoding of whole documents."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, explode

from riskframe.llm.chunks import Chunk, map_chunks, store_chunks
from riskframe.llm.lattice import PieceTable, segment_words
from riskframe.llm.pieces import Decoder, PieceModel
from riskframe.llm.tasks import Columns, as_valid_utf8, shuffle_cleanup, slice_by_size
from riskframe.llm.word_lookup import read_token_ids, with_token_ids
from riskframe.llm.words import build_list_array
from riskframe.runtime import materialize, ship_library

_ITEMS_PER_BATCH = 200_000
_ENCODED_SCHEMA = "doc_id long, n_tokens long, token_ids array<int>"


def _encode_chunk(chunk: Chunk, decoder: Decoder | None = None) -> Iterator[Columns]:
    """Replace each word in the chunk with its token ids."""
    words = chunk.words
    ids_by_code = read_token_ids(chunk)
    for batch in slice_by_size(words.lengths + 1, _ITEMS_PER_BATCH):
        offsets = words.offsets[batch.start : batch.stop + 1]
        ids = ids_by_code.take(words.codes[offsets[0] : offsets[-1]])
        n_tokens = np.diff(ids.offsets.to_numpy()[offsets - offsets[0]])
        token_ids = build_list_array(ids.flatten(), n_tokens)
        yield chunk.doc_ids[batch], n_tokens, token_ids, *(
            [decoder(token_ids)] if decoder else []
        )


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    round_trip: bool = False,
    chunk_words: int = 3_000_000,
) -> DataFrame:
    """Return doc_id, n_tokens and token_ids for each (doc_id, text) row, including duplicates.

    Each distinct word in the corpus is segmented once. A null or empty text has no tokens. The ids match
    the SentencePiece library, with two exceptions that decode to the same text: a span longer than
    ``MAX_WORD_BYTES`` with no guaranteed piece boundary is segmented in parts of that size, and
    user-defined symbols are scored like other pieces. Without byte fallback, each unknown character produces
    a separate unknown id. ``round_trip`` adds decoded_text in the same pass, equivalent to ``decode_tokens``.
    """
    with shuffle_cleanup(docs.sparkSession):
        chunks = store_chunks(docs, model.splitter(), chunk_words)
        words = chunks.select(explode("vocabulary").alias("word"))
        chunks_with_ids = with_token_ids(
            chunks,
            materialize(segment_words(words, PieceTable.of(model)), "segmented-words"),
        )
    if not round_trip:
        return map_chunks(chunks_with_ids, _encode_chunk, _ENCODED_SCHEMA)
    encoded = map_chunks(
        chunks_with_ids,
        partial(_encode_chunk, decoder=model.decoder()),
        f"{_ENCODED_SCHEMA}, decoded_text binary",
    )
    return encoded.withColumn("decoded_text", as_valid_utf8("decoded_text"))


def decode_tokens(token_ids: Column, model: PieceModel) -> Column:
    """Decode ``token_ids`` back to the original text, as normalized by the model.

    A null array returns null. Null and out-of-range ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    """
    ship_library(SparkSession.active())
    decoder = model.decoder()

    def decode_in_batches(id_lists: pa.Array) -> pa.Array:
        batches = slice_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy() + 1, _ITEMS_PER_BATCH
        )
        return pa.concat_arrays([decoder(id_lists[batch]) for batch in batches])

    return as_valid_utf8(arrow_udf(decode_in_batches, "binary")(token_ids))
