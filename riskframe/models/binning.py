"""Bin training rows into cached blocks that are cheap to scan once per tree level."""

import gc
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    xxhash64,
)

from riskframe.runtime import ship_library

MAX_BINS = 32

# Features are bit-packed into groups of this width, so one histogram update covers every feature in a group.
GROUP_BITS = 10
GROUPS_PER_WORD = 3

# Blocks are already serialized. With any other storage level, Spark would decompress them on each pass.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

# As in MLlib, bin edges are estimated from a sample of at least this size and then applied to every row.
_BIN_SAMPLE_ROWS = 10_000

# Blocks are sized to fit in the CPU cache. A task holds one byte per value in memory.
_BLOCK_ROWS = 32_768
_MAX_TASK_VALUES = 1 << 27


@dataclass(frozen=True)
class Bins:
    """Each feature's upper bin edges, and the word index, bit offset and bit mask of its packed bin index."""

    borders: Sequence[np.ndarray]
    word: np.ndarray
    shift: np.ndarray
    mask: np.ndarray

    @classmethod
    def of_borders(cls, bin_edges: Sequence[np.ndarray]) -> "Bins":
        widths = np.array([len(edges).bit_length() for edges in bin_edges], np.uint32)
        word = np.zeros(len(widths), np.intp)
        shift = np.zeros_like(widths)
        group, used_bits = 0, 0
        for feature in np.argsort(widths, kind="stable"):
            if used_bits + widths[feature] > GROUP_BITS:
                group, used_bits = group + 1, 0
            word[feature], shift[feature] = (
                group // GROUPS_PER_WORD,
                group % GROUPS_PER_WORD * GROUP_BITS + used_bits,
            )
            used_bits += widths[feature]
        return cls(bin_edges, word, shift, ((1 << widths) - 1) << shift)

    @property
    def sizes(self) -> np.ndarray:
        """The number of bin indices that each feature's bit field can represent."""
        return (self.mask >> self.shift).astype(np.intp) + 1

    @property
    def group(self) -> np.ndarray:
        """Each feature's group index, numbered across all words."""
        return self.word * GROUPS_PER_WORD + self.shift // GROUP_BITS

    def pack(self, values: np.ndarray) -> np.ndarray:
        """Bin ``values`` (one row per feature) and pack them into 32-bit words. NaN goes in the last bin."""
        words = np.zeros((self.word.max() + 1, values.shape[1]), np.uint32)
        for row, edges, word, shift in zip(values, self.borders, self.word, self.shift):
            words[word] |= np.searchsorted(edges, row).astype(np.uint32) << shift
        return words

    def unpack(self, words: np.ndarray) -> np.ndarray:
        """Unpack ``words`` into bin indices, with one row per feature."""
        bin_indices = np.empty((len(self.word), words.shape[1]), np.uint8)
        for row, word, mask, shift in zip(
            bin_indices, self.word, self.mask, self.shift
        ):
            row[:] = (words[word] & mask) >> shift
        return bin_indices

    @property
    def unpacked(self) -> "Bins":
        """The same bins in the layout that ``unpack`` produces: one byte per feature."""
        features = np.arange(len(self.word))
        return Bins(
            self.borders,
            features,
            np.zeros(len(features), np.uint8),
            (self.sizes - 1).astype(np.uint8),
        )


class Block(NamedTuple):
    """A block of binned training rows, each stored as one column of ``words``."""

    number: int
    words: np.ndarray
    labels: np.ndarray

    def random(self, seed: int, tree_id: int) -> np.random.Generator:
        """Return an RNG that produces the same draws on every pass, regardless of which task runs the block."""
        return np.random.default_rng([seed, tree_id, self.number, 1])


class BinnedDataset(NamedTuple):
    bins: Bins
    blocks: RDD


@cache
def settle_worker() -> None:
    """Exclude loaded modules from the garbage collection after each task, which takes longer than a short pass."""
    gc.collect()
    gc.freeze()


def _compute_bin_edges(sample: Sequence[float]) -> np.ndarray:
    """Return midpoints between distinct values, at evenly spaced quantiles if there are over ``MAX_BINS`` values."""
    values = np.array(sample)
    distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    lower_indices = np.arange(len(distinct) - 1)
    if len(distinct) > MAX_BINS:
        quantiles = np.searchsorted(
            counts.cumsum(), counts.sum() * np.arange(1, MAX_BINS) / MAX_BINS
        )
        lower_indices = np.unique(np.minimum(quantiles, lower_indices[-1]))
    return distinct[lower_indices] / 2 + distinct[lower_indices + 1] / 2


def _fit_bins(rows: DataFrame, n_rows: int) -> Bins:
    sample = rows.where(
        pmod(xxhash64(lit("bins"), "draw"), lit(max(n_rows // _BIN_SAMPLE_ROWS, 1)))
        == 0
    )
    values_by_feature = (
        sample.select(posexplode("values")).groupBy("pos").agg(collect_list("col"))
    )
    bin_edges = values_by_feature.rdd.mapValues(_compute_bin_edges).collectAsMap()
    return Bins.of_borders([bin_edges[feature] for feature in range(len(bin_edges))])


def _pack_rows(
    bins: Bins, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    settle_worker()
    for batch in batches:
        words = bins.pack(
            batch["values"].flatten().to_numpy().reshape(len(batch), -1).T
        )
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(words)
        words_by_row = pa.ListArray.from_arrays(offsets, words.T.ravel().view(np.int32))
        yield pa.record_batch(
            {"words": words_by_row, "label": batch["label"], "draw": batch["draw"]}
        )


def _split_into_blocks(
    n_blocks: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    settle_worker()
    first_block_id, words, labels = 0, [], []
    for batch in batches:
        first_block_id = batch["partition"][0].as_py() * n_blocks
        words.append(batch["words"].flatten().to_numpy().reshape(len(batch), -1).T)
        labels.append(batch["label"].to_numpy().astype(np.uint8))
    if not words:
        return
    chunks = (
        np.array_split(np.concatenate(arrays, axis=-1), n_blocks, axis=-1)
        for arrays in (words, labels)
    )
    for block_id, (block_words, block_labels) in enumerate(
        zip(*chunks), start=first_block_id
    ):
        if len(block_labels):
            block = {
                "number": [block_id],
                "words": [block_words.tobytes()],
                "labels": [block_labels.tobytes()],
            }
            yield pa.record_batch(block)


def _read_block(row: Row) -> tuple[int, Block]:
    labels = np.frombuffer(row.labels, np.uint8)
    return row.number, Block(
        row.number, np.frombuffer(row.words, np.uint32).reshape(-1, len(labels)), labels
    )


@contextmanager
def binned_rows(
    rows: DataFrame, n_rows: int, n_partitions: int
) -> Iterator[BinnedDataset]:
    """Bin and cache rows of (values, label, draw).

    Rows are binned map-side, so features are shuffled and sorted in their compact packed form. Block contents are
    determined by the draws and ``n_partitions``. Only the assignment of blocks to tasks depends on the cluster.
    """
    spark = rows.sparkSession
    ship_library(spark)
    bins = _fit_bins(rows, n_rows)
    n_cores = spark.sparkContext.defaultParallelism
    blocks_per_partition = ceil(n_rows / n_partitions / _BLOCK_ROWS)
    n_waves = ceil(n_rows * len(bins.borders) / _MAX_TASK_VALUES / n_cores)
    packed_df = rows.select("values", col("label").cast("int"), "draw").mapInArrow(
        partial(_pack_rows, bins), "words array<int>, label int, draw bigint"
    )
    sorted_df = packed_df.repartition(n_partitions, "draw").sortWithinPartitions("draw")
    blocks_df = sorted_df.select(
        "words", "label", spark_partition_id().alias("partition")
    ).mapInArrow(
        partial(_split_into_blocks, blocks_per_partition),
        "number bigint, words binary, labels binary",
    )
    keyed = blocks_df.rdd.map(_read_block).partitionBy(
        min(n_partitions * blocks_per_partition, n_waves * n_cores), int
    )
    blocks = keyed.values().persist(BLOCK_STORAGE)
    try:
        blocks.count()
        yield BinnedDataset(bins, blocks)
    finally:
        blocks.unpersist()
