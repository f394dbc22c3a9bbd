"""Deduplication of request and prediction streams with at-least-once delivery."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf


def _is_first_nearby(key: str) -> Column:
    """Flag the first row for each key within an Arrow batch. Only the key column is sent to Python."""

    @arrow_udf("boolean")
    def is_first(keys: pa.Array) -> pa.Array:
        codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
        mask = np.zeros(len(keys), dtype=bool)
        mask[np.unique(codes, return_index=True)[1]] = True
        return pa.array(mask)

    return is_first.asNondeterministic()(key)


def deduplicate_within_arrow_batch(stream: DataFrame, key: str) -> DataFrame:
    """Drop duplicates map-side, within each Arrow batch.

    Unlike batch deduplication, streaming deduplication does no partial aggregation before the shuffle, so
    a heavily retried request would become a hot key that overloads one task.
    """
    return stream.where(_is_first_nearby(key))


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, including across micro-batches and restarts.

    No watermark is set, because it would also drop late records that are not duplicates.
    """
    return deduplicate_within_arrow_batch(stream, key).dropDuplicates([key])
