"""Helpers for running Arrow UDFs with bounded memory and limiting the disk usage of multi-step jobs."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.runtime import session_settings, ship_library

SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 64

Columns = Iterable[pa.Array | np.ndarray | list]


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each query's shuffle files are deleted when the query finishes.

    Intended for jobs in which every step materializes its result.
    """
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def as_valid_utf8(column: Column | str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences, which Arrow rejects, with U+FFFD."""
    return make_valid_utf8(
        (col(column) if isinstance(column, str) else column).cast("string")
    )


def release_memory() -> None:
    """Release freed memory to the OS so that an idle worker does not retain its peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices whose total size exceeds ``limit`` by at most their last item."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(sizes)])
    ]


def text_slices(texts: pa.Array) -> list[slice]:
    """Return slices of roughly ``SLICE_BYTES`` each, without splitting any individual text."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW, SLICE_BYTES
    )


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            (
                values.cast(data_type)
                if isinstance(values, pa.Array)
                else pa.array(values, data_type)
            )
            for values, data_type in zip(columns, arrow_schema.types, strict=True)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return build_batch


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``. It must yield its columns in ``schema`` order."""
    ship_library(df.sparkSession)
    build_batch = _make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from map(build_batch, func(batches))
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group with ``applyInArrow``.

    Groups must be of bounded size, and ``func`` must return its columns in ``schema`` order.
    """
    ship_library(df.sparkSession)
    build_batch = _make_batch_builder(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(build_batch(func(group))), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped by ``key``."""
    ship_library(left.sparkSession)
    build_batch = _make_batch_builder(schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: pa.table(build_batch(func(lhs, rhs))), schema
    )


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to ``docs.text`` as an Arrow UDF, one slice at a time."""
    ship_library(docs.sparkSession)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in text_slices(texts)]
        )

    return arrow_udf(apply_in_slices, return_type)(as_valid_utf8("text"))
