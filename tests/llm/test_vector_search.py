"""Test pruned top-k inner product search against brute force."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from riskframe.llm.vector_scan import NO_SCORE, scan_top_k
from riskframe.llm.vector_search import quantize, top_inner_products
from riskframe.runtime import create_local_dataframe
from tests.support import NAN

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_id, k):
    ranked = sorted(
        (-int(vectors[query_id] @ vector), n)
        for n, vector in enumerate(vectors)
        if n != query_id
    )
    return [
        (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
    ]


def make_skewed_vectors(count):
    rng = np.random.default_rng(0)
    return (
        rng.normal(size=(count, 16))
        * 0.7 ** np.arange(16)
        * rng.lognormal(5, 1, (count, 1))
    ).astype(np.int64)


@pytest.mark.parametrize("kind", ["uneven", "ties", "negative"])
def test_blocked_search_matches_brute_force(spark, kind):
    rng = np.random.default_rng(1)
    vectors = (
        make_skewed_vectors(600) if kind == "uneven" else rng.integers(-1, 2, (600, 4))
    )
    if kind == "ties":
        vectors[::3] = 1
    if kind == "negative":
        vectors = np.abs(vectors) + 1
        vectors[::100] *= -1
    df = create_local_dataframe(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    df = df.withColumns(
        dict.fromkeys(("score", "rank", "block", "length"), lit("extra"))
    )
    result = top_inner_products(
        df.where("vec_id % 25 = 0"), df, block_values=1500, block_queries=10
    )
    expected = [
        row
        for query in range(0, 600, 25)
        for row in brute_force_top_k(vectors, query, 10)
    ]
    assert sorted(map(tuple, result.collect())) == expected


@pytest.mark.parametrize("copies", [False, True])
def test_bounds_prune_most_inner_products(copies):
    vectors = make_skewed_vectors(8000)
    ids = np.arange(8000)
    if copies:
        vectors[:] = vectors[0]
    top_k = scan_top_k(ids[:5], vectors[:5], np.full(5, NO_SCORE), ids, vectors, 10)
    assert top_k.ids.tolist() == [
        [row[2] for row in brute_force_top_k(vectors, query, 10)] for query in range(5)
    ]
    assert top_k.n_multiplied < 0.1 * 5 * len(vectors)


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.0001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 2.0, 9.0]),
        (None, [1.0]),
    ]
    rows += [(4, None), (5, [None, 1.0]), (6, [NAN]), (7, [float("-inf")])]
    df = create_local_dataframe(spark, rows, "vec_id long, embedding array<float>")
    vectors = df.withColumn("vector", quantize(col("embedding")))
    result = top_inner_products(vectors.where("vec_id IN (0, 4, 6)"), vectors)
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 1, 1024 * 512),
        (0, 2, 2, 0),
        (0, 3, 3, -2048),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert top_inner_products(
        create_local_dataframe(spark, [(0, [1])], VECTOR_SCHEMA),
        create_local_dataframe(spark, rows, VECTOR_SCHEMA),
    ).isEmpty()


def test_raises_on_int64_overflow():
    large_vectors = np.array([[2**40], [2**40]])
    with pytest.raises(OverflowError):
        scan_top_k(
            np.arange(2),
            large_vectors,
            np.full(2, NO_SCORE),
            np.arange(2),
            large_vectors,
            1,
        )
