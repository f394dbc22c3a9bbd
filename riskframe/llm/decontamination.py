"""Detect benchmark items that have leaked into documents, including fragmented or reordered copies.

A seed is a short word n-gram. A first pass reduces each document to the candidate spans whose seeds pass a
Bloom filter built from the benchmark; every tile lies within such a span. These seeds are joined to the items'
seeds, and the candidate pairs are compared by greedy string tiling. Prefix filtering excludes from the join
as many of an item's seeds as cannot form a leak on their own, starting with the most frequent in the corpus,
so common phrases do not generate candidate pairs. Words are compared by 64-bit hash.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    bit_or,
    col,
    collect_list,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
)

from riskframe.llm.tasks import Columns, as_valid_utf8, map_batches, text_slices
from riskframe.llm.tiling import greedy_tiles
from riskframe.llm.words import build_list_array, split_normalized_words, window_hashes
from riskframe.operators.joins import join_lookup
from riskframe.runtime import materialize

MAX_FILTER_CELLS = 1 << 22
_GAP_TOKEN = 32
_GAP = 0
_CANDIDATE_SPANS_SCHEMA = (
    "id long, tokens array<long>, places array<long>, seeds array<long>"
)
_TILES_SCHEMA = "array<struct<item_start: long, doc_start: long, n_words: long>>"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for leak detection.

    An item has leaked if tiles of at least ``min_tile`` words cover at least ``percent`` percent of it.
    A single tile of at least ``telling_tile`` words also counts, to catch excerpts from long items.
    """

    min_tile: int = 4
    percent: int = 60
    telling_tile: int = 13

    def may_hold(self, seed_starts: np.ndarray, n_words: int) -> bool:
        """Return whether tiles covering only these seeds of an item could meet either threshold."""
        covered = np.zeros(n_words + 2, bool)
        covered[seed_starts[:, None] + np.arange(1, self.min_tile + 1)] = True
        longest_run = np.diff(np.flatnonzero(~covered)).max() - 1
        return (
            100 * covered.sum() >= self.percent * n_words
            or longest_run >= self.telling_tile
        )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a size-capped blocked Bloom filter in which each seed sets two bits of a 64-bit cell.

    Saturation only increases the false positive rate.
    """
    n_cells = min(MAX_FILTER_CELLS, 1 << (seeds.count() * _GAP_TOKEN).bit_length())
    bit_mask = expr(
        "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63))"
    )
    cell_index = shiftright("seed", 12).bitwiseAND(n_cells - 1)
    nonzero_cells = (
        seeds.groupBy(cell_index.alias("cell"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells


def _might_contain(cells: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    cell = cells[(seeds >> 12) & (len(cells) - 1)]
    return (cell >> (seeds & 63)) & (cell >> ((seeds >> 6) & 63)) & 1 == 1


def _extract_candidate_spans(
    batches: Iterator[pa.RecordBatch], cells: np.ndarray, width: int
) -> Iterator[Columns]:
    """For each text with Bloom filter hits, yield the tokens those seeds cover, with ``_GAP`` after each span."""
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            words = split_normalized_words(batch["text"][row_slice])
            hashes, doc_indices = words.hashes(), words.owners
            seeds = window_hashes(hashes, width).view(np.int64)
            hits = np.flatnonzero(_might_contain(cells, seeds))
            hits = hits[doc_indices[hits] == doc_indices[hits + width - 1]]
            covered = np.zeros(len(hashes), bool)
            covered[hits[:, None] + np.arange(width)] = True
            selected = np.flatnonzero(covered | np.roll(covered, 1))

            n_selected, n_hits = (
                np.bincount(doc_indices[i], minlength=len(words.lengths))
                for i in (selected, hits)
            )
            columns = (
                batch["id"][row_slice],
                build_list_array(
                    np.where(covered[selected], hashes.view(np.int64)[selected], _GAP),
                    n_selected,
                ),
                build_list_array(
                    selected - words.offsets[doc_indices[selected]], n_selected
                ),
                build_list_array(seeds[hits], n_hits),
            )
            yield [column.filter(n_hits > 0) for column in columns]


def _materialize_candidate_spans(
    texts: DataFrame, key: str, cells: np.ndarray, width: int
) -> DataFrame:
    keyed = texts.select(
        col(key).cast("long").alias("id"), as_valid_utf8("text").alias("text")
    )
    spans = map_batches(
        keyed.where("id IS NOT NULL"),
        partial(_extract_candidate_spans, cells=cells, width=width),
        _CANDIDATE_SPANS_SCHEMA,
    )
    return materialize(
        spans.withColumn("row", monotonically_increasing_id()), "stretches"
    )


def _select_prefix_seeds(
    item_seeds: DataFrame, doc_seeds: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return (item, seed) for each item's rarest seeds. Any leak of the item must contain at least one of them."""

    def select_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            prefix_seeds = []
            for n_words, ranked_seeds in zip(
                batch["n_words"].to_pylist(), batch["commonest_first"]
            ):
                starts = ranked_seeds.values.field("start").to_numpy()
                n_pruned = bisect_left(
                    range(len(starts)),
                    True,
                    key=lambda n: rule.may_hold(starts[: n + 1], n_words),
                )
                prefix_seeds.append(
                    ranked_seeds.values.field("seed")[n_pruned:].unique().to_numpy()
                )
            yield batch["item"], prefix_seeds

    seed_counts = item_seeds.join(doc_seeds.groupBy("seed").count(), "seed")
    seeds_by_frequency = sort_array(
        collect_list(struct("count", "seed", "start")), asc=False
    )
    by_item = seed_counts.groupBy("item", "n_words").agg(
        seeds_by_frequency.alias("commonest_first")
    )
    return map_batches(
        by_item, select_seeds, "item long, seeds array<long>"
    ).selectExpr("item", "explode(seeds) AS seed")


def _tile_pairs(batches: Iterator[pa.RecordBatch], min_tile: int) -> Iterator[Columns]:
    for batch in batches:
        tilings = []
        for item_tokens, doc_tokens, positions in zip(
            batch["item_tokens"], batch["tokens"], batch["places"]
        ):
            tiles = greedy_tiles(
                item_tokens.values.to_numpy(), doc_tokens.values.to_numpy(), min_tile
            )
            tilings.append(
                [
                    (start, positions[index].as_py(), length)
                    for start, index, length in sorted(tiles)
                ]
            )
        yield batch["doc_id"], batch["item_id"], batch[
            "item_tokens"
        ].value_lengths(), tilings


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Find the ``benchmark`` items (item_id, text) that have leaked into ``docs`` (doc_id, text).

    Returns doc_id, item_id, coverage (the fraction of the item's words covered by tiles) and tiles (item_start,
    doc_start and n_words, with zero-based word offsets). Case and punctuation are ignored. Rows with a null id
    or text, and texts shorter than the minimum tile, never match. Results are deduplicated on
    (doc_id, item_id), keeping the highest coverage.
    """
    match_all_filter = np.array([-1])
    items = _materialize_candidate_spans(
        benchmark, "item_id", match_all_filter, rule.min_tile
    )
    item_seeds = items.selectExpr(
        "row AS item", "size(tokens) AS n_words", "posexplode(seeds) AS (start, seed)"
    )
    candidates = _materialize_candidate_spans(
        docs, "doc_id", _build_bloom_filter(item_seeds), rule.min_tile
    )

    doc_seeds = candidates.select("row", explode(array_distinct("seeds")).alias("seed"))
    matches = join_lookup(
        doc_seeds, _select_prefix_seeds(item_seeds, doc_seeds, rule), ["seed"], "row"
    )
    pairs = (
        matches.select("row", "item")
        .dropna()
        .distinct()
        .join(candidates.withColumnRenamed("id", "doc_id"), "row")
    )
    item_tokens = items.selectExpr(
        "row AS item", "id AS item_id", "tokens AS item_tokens"
    )
    pairs = join_lookup(pairs, item_tokens, ["item"], "row")

    tiled_pairs = map_batches(
        pairs.select("doc_id", "item_id", "item_tokens", "tokens", "places"),
        partial(_tile_pairs, min_tile=rule.min_tile),
        f"doc_id long, item_id long, n_words long, tiles {_TILES_SCHEMA}",
    )
    n_covered = aggregate(
        "tiles.n_words", lit(0).cast("long"), lambda total, length: total + length
    )
    meets_coverage = 100 * n_covered >= rule.percent * col("n_words")
    leaks = tiled_pairs.where(
        meets_coverage | (array_max("tiles.n_words") >= rule.telling_tile)
    )
    best_match = F.max(struct((n_covered / col("n_words")).alias("coverage"), "tiles"))
    return (
        leaks.groupBy("doc_id", "item_id")
        .agg(best_match.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows of ``docs`` whose doc_id has a benchmark leak, preserving all columns."""
    contaminated_ids = materialize(
        find_leaks(docs, benchmark, rule).select("doc_id").distinct(), "leaking"
    )
    return docs.join(
        contaminated_ids, docs["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )
