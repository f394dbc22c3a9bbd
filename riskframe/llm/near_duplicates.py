"""Near-duplicate detection: an exact Jaccard self-join on word shingles, reported as connected components.

Identical shingle sets are first deduplicated into one node. The nodes' PartEnum signatures are then counted
across the corpus. A node that must share n signatures with any match can drop its n - 1 most frequent ones,
which filters out boilerplate, and its singleton signatures, which prunes nearly all unrelated nodes.
The remaining candidates are compared exactly. Shingles are identified by 64-bit hashes, and sets by 128-bit
fingerprints.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    shiftright,
    struct,
)

from riskframe.llm.chunks import SLOT_BITS, Chunk, count_words, map_chunks, store_chunks
from riskframe.llm.components import component_roots
from riskframe.llm.set_comparison import link_sets
from riskframe.llm.signatures import SimilarityConfig, shingle_sets
from riskframe.llm.tallies import read_totals, aggregate_counts, with_totals
from riskframe.llm.tasks import Columns, shuffle_cleanup
from riskframe.llm.words import (
    distinct_hashes,
    lengths_to_offsets,
    mix_hashes,
    spaced_words,
)
from riskframe.operators.joins import with_group_totals
from riskframe.runtime import materialize, materialize_with_cleanup

_CHUNK_WORDS = 1_000_000
_FINGERPRINTS_SCHEMA = (
    "address long, doc_id long, n_shingles long, sum_a long, sum_b long"
)
_SETS_SCHEMA = (
    "node long, copies long, size long, signatures array<long>, shingles array<long>"
)


def _compute_fingerprints(
    chunk: Chunk, similarity: SimilarityConfig
) -> Iterator[Columns]:
    sets = shingle_sets(chunk.words, similarity.shingle_words)
    sizes = [len(shingles) for shingles in sets]
    shingles = np.concatenate(sets)
    prefix_sums = (
        np.append(np.uint64(0), values.cumsum())
        for values in (shingles, mix_hashes(shingles))
    )
    hash_sums = (
        np.diff(values[lengths_to_offsets(sizes)]).view(np.int64)
        for values in prefix_sums
    )
    yield (chunk.number << SLOT_BITS) + np.arange(
        len(sets)
    ), chunk.doc_ids, sizes, *hash_sums


def _group_exact_duplicates(
    chunks: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document with its node (the lowest address with the same shingle set) and node aggregates."""
    fingerprints = materialize(
        map_chunks(
            chunks,
            partial(_compute_fingerprints, similarity=similarity),
            _FINGERPRINTS_SCHEMA,
        ),
        "sets",
    )
    keyed = fingerprints.withColumn("sum_a", expr("if(n_shingles = 0, address, sum_a)"))
    aggregations = {
        "node": (F.min, "address"),
        "first_id": (F.min, "doc_id"),
        "copies": (F.sum, lit(1)),
    }
    members = with_group_totals(keyed, ["sum_a", "sum_b"], "address", **aggregations)
    return materialize(members.drop("sum_a", "sum_b"), "members")


def _compute_node_signatures(
    chunk: Chunk, similarity: SimilarityConfig
) -> tuple[list[tuple], np.ndarray]:
    """Return (node, copies, shingles, bands) per node in the chunk, and all band signatures in the same order."""
    sets = shingle_sets(chunk.words, similarity.shingle_words)
    nodes = []
    for node_row in chunk.row["nodes"].as_py():
        shingles = sets[node_row["node"] - (chunk.number << SLOT_BITS)]
        nodes.append(
            (
                node_row["node"],
                node_row["copies"],
                shingles,
                list(similarity.sign(shingles)),
            )
        )
    return nodes, np.concatenate(
        [signatures for *_, bands in nodes for signatures, _ in bands]
    )


def _count_signatures(
    chunk: Chunk, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    signatures, counts = np.unique(
        _compute_node_signatures(chunk, similarity)[1], return_counts=True
    )
    return signatures, counts[None]


def _candidates(chunk: Chunk, similarity: SimilarityConfig) -> Iterator[Columns]:
    """Yield candidate nodes with their prefix signatures. Any match must share at least one of these."""
    nodes, all_signatures = _compute_node_signatures(chunk, similarity)
    frequencies = read_totals(chunk, "totals", 1).counts[0][
        distinct_hashes(all_signatures)[2]
    ]
    rows = []
    for node, copies, shingles, bands in nodes:
        prefixes = []
        for signatures, min_overlap in bands:
            band_frequencies = frequencies[: len(signatures)]
            frequencies = frequencies[len(signatures) :]
            n_singletons = np.count_nonzero(band_frequencies == 1)
            if n_singletons + min_overlap <= len(signatures):
                rarest_first = signatures[np.lexsort((signatures, band_frequencies))]
                prefixes.append(
                    rarest_first[n_singletons : len(signatures) - min_overlap + 1].view(
                        np.int64
                    )
                )
        if prefixes:
            rows.append(
                (
                    node,
                    copies,
                    len(shingles),
                    np.concatenate(prefixes),
                    shingles.view(np.int64),
                )
            )
    if rows:
        yield map(list, zip(*rows))


def _build_candidate_sets(
    chunks: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    by_chunk = nodes.groupBy(shiftright("node", SLOT_BITS).alias("chunk"))
    node_lists = by_chunk.agg(collect_list(struct("node", "copies")).alias("nodes"))
    chunks_with_nodes = chunks.join(node_lists.hint("merge"), "chunk")
    totals = aggregate_counts(
        chunks_with_nodes,
        partial(_count_signatures, similarity=similarity),
        count_words(chunks),
    )
    enriched = with_totals(chunks_with_nodes, totals, "totals")
    return materialize(
        map_chunks(enriched, partial(_candidates, similarity=similarity), _SETS_SCHEMA),
        "candidates",
    )


def _build_report(members: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    linked = (
        edges.groupBy("node")
        .agg(F.sum("n_links").alias("partners"))
        .join(component_roots(edges), "node", "left")
        .join(nodes, "node")
        .selectExpr(
            "node AS address", "partners", "first_id", "coalesce(root, node) AS root"
        )
    )
    components = with_group_totals(
        materialize(linked, "linked"), ["root"], "address", leader=(F.min, "first_id")
    )
    joined_members = materialize(
        members.join(components.drop("first_id"), "address", "left"), "members"
    )
    aggregations = {
        "component_id": (F.min, coalesce("leader", "first_id")),
        "n_near": (F.max, "partners"),
    }
    return with_group_totals(
        joined_members, ["node"], "address", **aggregations
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "copies - 1 + coalesce(n_near, 0) AS n_links",
    )


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Assign each (doc_id, text) row to a connected component of near-duplicates.

    Returns doc_id, n_shingles, component_id (the smallest doc_id in the component) and n_links (the number of
    other rows that directly match the row). Texts are split on ASCII whitespace and A-Z is lowercased. Null
    texts and texts without words match nothing. Duplicate rows match each other. A null doc_id is never chosen
    as a component's representative.

    Each task holds about twice ``block_shingles`` shingles in memory. Links are counted in linear time for texts
    close to their component's core, but every other text is compared with the whole component. Disabling
    ``count_links`` avoids this cost and omits n_links.
    """

    def build_components() -> DataFrame:
        chunks = store_chunks(docs, spaced_words, _CHUNK_WORDS)
        members = _group_exact_duplicates(chunks, similarity)
        nodes = members.where("address = node AND n_shingles > 0").select(
            "node", "copies", "first_id"
        )
        candidates = _build_candidate_sets(chunks, nodes, similarity)
        report = _build_report(
            members,
            nodes,
            link_sets(candidates, similarity.percent, count_links, block_shingles),
        )
        return report if count_links else report.drop("n_links")

    with shuffle_cleanup(docs.sparkSession):
        return materialize_with_cleanup(docs.sparkSession, build_components, "classes")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest doc_id in each near-duplicate component, preserving all columns.

    If that doc_id is duplicated, one row is kept per distinct text. Rows with a null doc_id are always kept.
    """
    components = similarity_classes(docs, similarity, count_links=False)
    id_stats = components.groupBy(col("doc_id").alias("id")).agg(
        bool_or(col("doc_id") == col("component_id")).alias("leads"),
        count("*").alias("n_rows"),
    )
    duplicate_ids = materialize(
        id_stats.where("NOT leads OR n_rows > 1").drop("n_rows"), "exceptions"
    )
    unique_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["id"], "left_anti"
    )
    repeated_canonical_ids = duplicate_ids.where("leads")
    if repeated_canonical_ids.isEmpty():
        return unique_docs
    canonical_docs = docs.join(
        repeated_canonical_ids,
        docs["doc_id"] == repeated_canonical_ids["id"],
        "left_semi",
    )
    return unique_docs.union(canonical_docs.dropDuplicates(["doc_id", "text"]))
