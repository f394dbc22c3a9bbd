"""Exact top-k search by inner product, for any number of queries and vectors.

Vectors are range-partitioned into blocks by descending norm. All queries first search the highest-norm block.
The k-th score found there is a lower bound, and a query then searches only the blocks whose norms are large
enough to reach it. Nothing is broadcast: each task gets one block of vectors and one block of queries.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    transform,
    when,
    xxhash64,
)

from riskframe.functions.columns import nested_literal
from riskframe.llm.tasks import Columns, map_groups
from riskframe.llm.vector_scan import NO_SCORE, scan_top_k
from riskframe.runtime import target_parallelism, materialize

# Maximum number of buckets in the summary of block norms collected to the driver.
_MAX_STEPS = 1024
_ROUNDING_MARGIN = 1 + 1e-9


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Quantize each component to floor(scale * x). Return null if the vector or a component is null or not finite."""
    components = embedding.cast("array<double>")
    all_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    return when(all_finite, transform(components, lambda x: floor(x * scale)))


def _prepare_vectors(df: DataFrame, name: str) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid = typed.where(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    deduplicated = valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return materialize(deduplicated.withColumn("length", norm), name)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _search_tile(tile: pa.Table, k: int) -> Columns:
    is_query = tile["floor"].is_valid().to_numpy()
    if is_query.all() or not is_query.any():
        return [], [], []
    ids = tile["vec_id"].to_numpy()
    vectors = _to_matrix(tile["vector"].combine_chunks())
    min_scores = tile["floor"].drop_null().to_numpy()
    top_k = scan_top_k(
        ids[is_query],
        vectors[is_query],
        min_scores,
        ids[~is_query],
        vectors[~is_query],
        k,
    )
    has_score = top_k.scores != NO_SCORE
    return (
        ids[is_query][np.nonzero(has_score)[0]],
        top_k.ids[has_score],
        top_k.scores[has_score],
    )


def _search_blocks(
    probes: DataFrame, blocks: DataFrame, n_groups: int, k: int
) -> DataFrame:
    """Return the top-k vectors for each (query, block) pair in ``probes``."""
    group = pmod(xxhash64("vec_id"), lit(n_groups)).cast("int")
    queries = probes.select("block", group.alias("group"), "vec_id", "vector", "floor")
    all_groups = explode(sequence(lit(0), lit(n_groups - 1)))
    replicated_vectors = blocks.select(
        "block", all_groups.alias("group"), "vec_id", "vector"
    )
    tiles = queries.unionByName(replicated_vectors, allowMissingColumns=True)
    tiles = tiles.repartition(target_parallelism(tiles.sparkSession), "block", "group")
    schema = "query_id long, vec_id long, score long"
    return map_groups(tiles, ["block", "group"], partial(_search_tile, k=k), schema)


def _last_candidate_block(blocks: DataFrame) -> Column:
    """Return the last block a query must search, given its norm (``length``) and minimum score (``floor``)."""
    last_block = blocks.agg(F.max("block")).first()[0] or 0
    blocks_per_bucket = last_block // _MAX_STEPS + 1
    buckets = blocks.groupBy(floor(col("block") / blocks_per_bucket))
    summary = buckets.agg(
        F.max("length").alias("length"), F.max("block").alias("block")
    ).collect()
    bounds = nested_literal(
        [bucket.asDict() for bucket in summary],
        "array<struct<length: double, block: int>>",
    )
    reachable = F.filter(
        bounds,
        lambda bucket: bucket.length * col("length") * _ROUNDING_MARGIN >= col("floor"),
    )
    return array_max(reachable.block)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    block_values: int = 1 << 20,
    block_queries: int = 4096,
) -> DataFrame:
    """Return query_id, rank, vec_id and score for each query's top ``k`` inner products. Ties go to the smaller id.

    Both inputs need a vec_id and an integer ``vector``. A query never matches its own id, and gets fewer rows
    if there are fewer candidates. Rows with a null id, vector or component are dropped. Ids are deduplicated,
    keeping the smallest vector. Shorter vectors are zero-padded. Products that overflow 64 bits raise an error.
    Each task holds about ``block_values`` vector components and ``block_queries`` queries.
    """
    queries = _prepare_vectors(queries, "queries")
    vectors = _prepare_vectors(vectors, "vectors")
    n_groups = queries.count() // block_queries + 1
    n_values = vectors.agg(count("*") * F.max(size("vector") + 1)).first()[0] or 0
    by_norm = vectors.repartitionByRange(
        n_values // block_values + 1, desc("length"), "vec_id"
    )
    blocks = materialize(
        by_norm.withColumn("block", spark_partition_id()), "vector-blocks"
    )

    initial_probes = queries.withColumns({"block": lit(0), "floor": lit(NO_SCORE)})
    initial_top_k = materialize(
        _search_blocks(initial_probes, blocks.where("block = 0"), n_groups, k),
        "first-winners",
    )
    min_scores = initial_top_k.groupBy(col("query_id").alias("vec_id")).agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    probes = (
        queries.join(min_scores, "vec_id", "left")
        .withColumn("floor", coalesce("floor", lit(NO_SCORE)))
        .withColumn("reach", _last_candidate_block(blocks))
        .where("reach > 0")
        .withColumn("block", explode(sequence(lit(1), "reach")))
    )
    candidates = initial_top_k.unionByName(
        _search_blocks(probes, blocks.where("block > 0"), n_groups, k)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
