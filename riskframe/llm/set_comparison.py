"""Exact similarity join of sets that share signatures, without materializing candidate pairs.

Sets are assigned to groups, and groups are split into blocks of bounded size. A tile is a pair of blocks.
Each set is routed to the tiles that pair its own block with the blocks of any group containing one of its
signatures. Every linked pair is therefore compared in exactly one tile regardless of the grouping; a good
grouping only reduces the number of tiles. Each tile computes its intersection sizes by matrix multiplication
and emits one row per linked set.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
)

from riskframe.functions.columns import with_columns_no_pushdown
from riskframe.llm.components import component_roots
from riskframe.llm.tasks import Columns, map_groups
from riskframe.operators.joins import with_group_totals
from riskframe.runtime import target_parallelism, materialize

# A minimum weight per set bounds the number of sets in a block as well as the number of shingles.
_MIN_SET_WEIGHT = 1000
_COLUMNS_PER_BATCH = 4096


def _intersection_sizes(shingles: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful."""
    set_indices = np.repeat(
        np.arange(len(shingles)), shingles.value_lengths().to_numpy()
    )
    values = shingles.flatten().to_numpy()
    sort_order = np.argsort(values)
    is_duplicate = np.append(False, np.diff(values[sort_order]) == 0)
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_indices = set_indices[sort_order][is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    intersections = np.zeros((len(shingles), len(shingles)), np.int64)
    boundaries = np.flatnonzero(np.diff(columns // _COLUMNS_PER_BATCH)) + 1
    for rows, cols in zip(
        np.split(set_indices, boundaries),
        np.split(columns % _COLUMNS_PER_BATCH, boundaries),
    ):
        incidence = np.zeros((len(shingles), cols.max(initial=0) + 1), np.float32)
        incidence[rows, cols] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest row index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = labels[np.where(adjacency, labels, labels[:, None]).min(axis=1)]
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels


def _compare_tile(tile: pa.Table, percent: int) -> Columns:
    """Return (node, root, n_links) for the linked sets in a tile.

    Sets on side 1 are compared with those on side -1. Sets on side 0 are compared with all others.
    """
    tile = tile.sort_by("node")
    shingles = tile["shingles"].combine_chunks()
    nodes, sides, copies = (
        tile[name].to_numpy() for name in ("node", "side", "copies")
    )
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    intersections = _intersection_sizes(shingles)
    is_similar = 100 * intersections >= percent * (
        sizes[:, None] + sizes - intersections
    )
    adjacency = is_similar & (sides[:, None] * sides <= 0) & (nodes[:, None] != nodes)
    n_links = adjacency @ copies
    return (
        nodes[n_links > 0],
        nodes[_label_components(adjacency)][n_links > 0],
        n_links[n_links > 0],
    )


def _compare(sets: DataFrame, visits: DataFrame, percent: int) -> DataFrame:
    """Compare sets tile by tile and return rows of (node, root, n_links).

    Each row of ``visits`` (node, own, other) routes a set to the tile of its own block and a target block.
    """
    own_block = col("own")
    other_block = col("other")
    tiles = visits.join(sets, "node").select(
        least(own_block, other_block).alias("low"),
        greatest(own_block, other_block).alias("high"),
        when(own_block < other_block, 1)
        .when(own_block > other_block, -1)
        .otherwise(0)
        .alias("side"),
        "node",
        "copies",
        "shingles",
    )
    tiles = tiles.repartition(target_parallelism(sets.sparkSession), "low", "high")
    compare = partial(_compare_tile, percent=percent)
    return materialize(
        map_groups(
            tiles, ["low", "high"], compare, "node long, root long, n_links long"
        ),
        "links",
    )


def _block_key(group: str, piece: str) -> Column:
    return concat_ws("/", group, piece)


def _split_into_blocks(groups: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each group into blocks, adding the block index ``piece`` and block count ``n_pieces``."""
    with_weights = with_group_totals(groups, ["group"], "node", total=(F.sum, "weight"))
    with_block_counts = with_weights.withColumn(
        "n_pieces", ceil(col("total") / block_shingles)
    ).drop("total")
    return materialize(
        with_block_counts.withColumn("piece", pmod(F.hash("node"), col("n_pieces"))),
        "blocks",
    )


def _route_sets(postings: DataFrame, blocks: DataFrame) -> DataFrame:
    """Route each set to the blocks it must be compared with, skipping comparisons within a ``settled`` group."""
    block_postings = materialize(postings.join(blocks, "node"), "postings")
    sources = block_postings.select("signature", "group", "piece", "settled").distinct()
    targets = block_postings.selectExpr(
        "signature", "group AS other_group", "n_pieces AS other_pieces"
    ).distinct()
    candidates = sources.join(targets, "signature").where(
        "NOT settled OR group != other_group"
    )
    routes = (
        block_postings.join(candidates, ["signature", "group", "piece"])
        .select("node", "group", "piece", "other_group", "other_pieces")
        .distinct()
        .withColumn("other_piece", explode(sequence(lit(0), col("other_pieces") - 1)))
    )
    own_block = _block_key("group", "piece")
    other_block = _block_key("other_group", "other_piece")
    return routes.select("node", own_block.alias("own"), other_block.alias("other"))


def _route_to_first_block(blocks: DataFrame) -> DataFrame:
    """Route sets so that each block is compared only with the first block of its group."""
    last_block = when(col("piece") == 0, col("n_pieces") - 1).otherwise(0)
    routes = blocks.withColumn("other_piece", explode(sequence(lit(0), last_block)))
    return routes.select(
        "node",
        _block_key("group", "piece").alias("own"),
        _block_key("group", "other_piece").alias("other"),
    )


def _guaranteed_links(sets: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Return links for the sets that are close enough to their group's core to be guaranteed to form a clique.

    The core contains the shingles found in a majority of the sets in the group's first block. For any two
    sets, the intersection is at least the core minus their missing shingles, and the union is at most the
    core plus their extra shingles.
    """
    sample = blocks.where("piece = 0").withColumn(
        "n_sets", count("*").over(Window.partitionBy("group"))
    )
    occurrences = sample.join(sets, "node").select(
        "group", "n_pieces", "n_sets", explode("shingles").alias("shingle")
    )
    cores = (
        occurrences.groupBy(*occurrences.columns)
        .count()
        .where("2 * count > n_sets")
        .groupBy("group", "n_pieces")
        .agg(collect_list("shingle").alias("core"))
        .select(
            "group",
            "core",
            explode(sequence(lit(0), col("n_pieces") - 1)).alias("piece"),
        )
    )
    n_core = size("core").cast("long")
    n_shared = col("n_shared")
    n_missing = n_core - n_shared
    n_extra = col("size") - n_shared
    members = blocks.join(sets, "node").join(cores, ["group", "piece"])
    close_sets = with_columns_no_pushdown(
        members, {"n_shared": size(array_intersect("shingles", "core"))}
    ).where(100 * (n_core - 2 * n_missing) >= percent * (n_core + 2 * n_extra))
    close_sets = materialize(close_sets.select("group", "node", "copies"), "close-sets")
    cliques = with_group_totals(
        close_sets, ["group"], "node", root=(F.min, "node"), total=(F.sum, "copies")
    )
    return materialize(
        cliques.selectExpr("node", "root", "total - copies AS n_links").where(
            "n_links > 0"
        ),
        "links",
    )


def link_sets(
    sets: DataFrame, percent: int, count_all_links: bool, block_shingles: int
) -> DataFrame:
    """Return (node, root, n_links) rows for the linked ``sets`` (node, copies, size, signatures, shingles).

    The (node, root) edges span the connected components. With ``count_all_links``, a node's n_links values sum
    to the total copies of its neighbors.

    A linear first pass resolves most of each large group, marking those sets ``settled`` so that they are not
    compared with each other. With ``count_all_links``, it resolves the sets that are guaranteed to link
    pairwise. Otherwise it resolves all sets connected through comparison with the group's first block.
    """
    weight = least(greatest("size", lit(_MIN_SET_WEIGHT)), lit(block_shingles)).alias(
        "weight"
    )
    postings = sets.select("node", weight, explode("signatures").alias("signature"))
    posting_stats = with_group_totals(
        postings, ["signature"], "node", first=(F.min, "node"), holders=(F.sum, lit(1))
    )
    posting_stats = materialize(posting_stats.where("holders > 1"), "postings")
    postings = posting_stats.select("node", "signature")
    groups = posting_stats.groupBy("node", "weight").agg(
        F.min("first").alias("group"), lit(False).alias("settled")
    )
    blocks = _split_into_blocks(groups, block_shingles)
    large_groups = blocks.where("n_pieces > 1")
    if large_groups.isEmpty():
        return _compare(sets, _route_sets(postings, blocks), percent)

    if count_all_links:
        first_pass_links = _guaranteed_links(sets, large_groups, percent)
        components = first_pass_links.select("node", "root")
    else:
        first_pass_links = _compare(sets, _route_to_first_block(large_groups), percent)
        roots = component_roots(first_pass_links)
        components = roots.union(roots.select("root", "root").distinct())
    # Use the bitwise complement of each component's root as its group id to avoid collisions with other groups.
    regrouped = blocks.join(components, "node", "left").selectExpr(
        "node",
        "weight",
        "coalesce(~root, group) AS group",
        "root IS NOT NULL AS settled",
    )
    remaining_routes = _route_sets(
        postings, _split_into_blocks(regrouped, block_shingles)
    )
    return first_pass_links.union(_compare(sets, remaining_routes, percent))
