"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import set_comparison
from riskframe.llm.components import component_roots
from riskframe.llm.near_duplicates import drop_near_duplicates, similarity_classes
from riskframe.llm.signatures import SimilarityConfig
from riskframe.runtime import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, whitespace_tokenize, words


def naive_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(texts, similarity):
    width = similarity.shingle_words
    tokenized = [whitespace_tokenize(text) for text in texts]
    sets = [
        {tuple(w[n : n + width]) for n in range(max(len(w) - width, 0) + 1) if w}
        for w in tokenized
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]
    roots = naive_connected_components(range(len(sets)), edges)
    degrees = Counter(n for edge in edges for n in edge)
    return [(n, len(shingles), roots[n], degrees[n]) for n, shingles in enumerate(sets)]


@pytest.fixture(scope="module")
def texts():
    """Generate edited copies above and below the similarity threshold, a long chain and a dense cluster."""
    rng = Random(9)
    corpus = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE  two", "one two"]
    for size in (8, 30, 66, 75, 100, 150, 400):
        original = words(rng, size)
        for _ in range(12):
            edited = original[: size - rng.randint(0, size // 5)]
            for _ in range(rng.randint(0, size // 50)):
                edited[rng.randrange(len(edited))] = "changed"
            corpus.append(" ".join(edited))
    chain_words = words(rng, 300)
    cluster_words = words(rng, 120)
    corpus += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 5)]
    corpus += [" ".join([*cluster_words, f"own{n}"]) for n in range(60)] + [
        " ".join(cluster_words)
    ] * 100
    for n_edits in range(1, 4):
        corpus += [
            " ".join(
                w if rng.random() > n_edits / 120 else "edited" for w in cluster_words
            )
            for _ in range(15)
        ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    ("similarity", "count_links", "block_shingles"),
    [
        (SimilarityConfig(3, 90), True, 500_000),
        (SimilarityConfig(), True, 8000),
        (SimilarityConfig(), False, 8000),
    ],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, texts, similarity, count_links, block_shingles
):
    result = similarity_classes(
        make_documents(spark, texts), similarity, count_links, block_shingles
    )
    expected = [
        row if count_links else row[:3]
        for row in brute_force_clusters(texts, similarity)
    ]
    assert sorted(map(tuple, result.collect())) == expected


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 700), st.integers(50, 100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_sets_at_threshold_meet_required_signature_overlap(
    n_common, percent, split_ratio, seed
):
    similarity = SimilarityConfig(percent=percent)
    n_differences = similarity.max_differences(n_common)
    shingles = np.random.default_rng(seed).integers(
        0, 2**64, n_common + n_differences, np.uint64
    )
    n_first = round(split_ratio * n_differences)
    first, second = (
        list(similarity.sign(part))
        for part in (shingles[: n_first + n_common], shingles[n_first:])
    )
    assert any(
        len(np.intersect1d(a, b)) >= max(m, n) > 0 for a, m in first for b, n in second
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_dense_near_duplicate_cluster_scales_linearly(spark, monkeypatch, count_links):
    comparisons, compare = [], set_comparison._compare

    def compare_spy(sets, planned_df, percent):
        comparisons.extend(planned_df.collect())
        return compare(sets, planned_df, percent)

    monkeypatch.setattr(set_comparison, "_compare", compare_spy)
    base_words = words(Random(1), 100)
    # The first text shares the cluster's signatures, but is too short to meet the similarity threshold.
    docs = make_documents(
        spark,
        [
            " ".join(base_words[:78]),
            *(" ".join([*base_words, f"own{n}"]) for n in range(400)),
        ],
    )
    clusters = similarity_classes(docs, count_links=count_links, block_shingles=20_000)
    assert Counter(row.component_id for row in clusters.collect()) == {0: 1, 1: 400}
    # Expect about three comparisons per text: one in each direction with the first block, and one with the outlier.
    # Comparing all pairs of blocks would take 21.
    assert (
        len(comparisons) < 4 * 400
        and max(Counter(row[1:] for row in comparisons).values()) < 50
    )


def test_connected_components_of_path_and_star_graphs(spark):
    rng = Random(2)
    nodes = rng.sample(range(1000), 130)
    edges = [
        *zip(nodes[:30], nodes[1:30]),
        *((max(nodes[30:]), node) for node in nodes[30:]),
    ]
    roots = dict(
        component_roots(
            create_local_dataframe(spark, edges, "node long, root long")
        ).collect()
    )
    assert roots == {
        node: root
        for node, root in naive_connected_components(nodes, edges).items()
        if node != root
    }


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(words(Random(3), 80))
    rows = [
        (4, text),
        (2, text + " more"),
        (2, text + " more"),
        (5, "other"),
        (6, None),
        (7, ""),
        (None, text),
    ]
    docs = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [2, 5, 6, 7, None]
    )


def test_empty_input_returns_no_clusters(spark):
    assert similarity_classes(make_documents(spark, [])).isEmpty()
