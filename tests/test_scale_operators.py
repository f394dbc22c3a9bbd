"""Tests for the distributed replacements for single-task operators, forcing their large-data code paths."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, row_number, when

from riskframe import runtime
from riskframe.operators import metrics
from riskframe.operators.joins import join_lookup
from riskframe.operators.quantiles import summarize, summarize_features, summarize_flags
from riskframe.operators.ranking import (
    RANGE_BUCKET,
    with_range_buckets,
    with_row_number,
)
from riskframe.queries import evaluation, evaluation_sql
from riskframe.runtime import create_local_dataframe
from tests.support import brute_force_auc, get_physical_plan, collect_by_key, run_sql

QUANTILES = (0.0, 0.1, 0.25, 0.5, 0.95, 1.0)
SCORED_SCHEMA = "part int, is_default int, probability double"


@pytest.mark.parametrize("sortable_rows", [3, 100_000])
def test_quantiles_match_numpy(spark, sortable_rows):
    rng = np.random.default_rng(1)
    series = [
        rng.normal(size=3000),
        np.concatenate([np.full(1000, 0.25), rng.random(2000)]),
        np.concatenate([1e9 + rng.random(2000) * 1e-3, [-1e15, 1e15]]),
        np.array([1.0, 2.0, 3.0, 10.0]),
        np.array([7.0]),
    ]
    rows = [
        (series_id, float(value))
        for series_id, values in enumerate(series)
        for value in values
    ]
    df = create_local_dataframe(
        spark, [*rows, (0, None), (9, None)], "series int, value double"
    )
    summaries = summarize(df, QUANTILES, sortable_rows=sortable_rows)
    for series_id, values in enumerate(series):
        assert summaries[series_id].quantiles == pytest.approx(
            np.quantile(values, QUANTILES), rel=1e-14
        )
    assert (summaries[0].n_rows, summaries[0].n_values, summaries[9].quantiles) == (
        3001,
        3000,
        None,
    )


def test_summarize_flags_matches_summarize_features(spark):
    df = create_local_dataframe(
        spark, [(0, 1, 1), (0, 1, 0), (0, 1, 0), (0, 1, 1)], "a int, b int, c int"
    )
    expected = summarize_features(df, df.columns, QUANTILES)
    for name, actual in summarize_flags(df, df.columns, QUANTILES).items():
        assert actual.quantiles == expected[name].quantiles
        assert (actual.mean, actual.std) == pytest.approx(
            (expected[name].mean, expected[name].std)
        )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("keys", [[], ["part"]])
def test_with_row_number_matches_window_function(spark, keys):
    partition_key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 40)
    df = spark.range(3000).select(
        "id", partition_key.alias("part"), (F.hash("id") % 7).alias("score")
    )
    order_by = [desc("score"), "id"]
    expected_df = df.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    assert collect_by_key(with_row_number(df, order_by, keys), "id") == collect_by_key(
        expected_df, "id"
    )


@pytest.mark.usefixtures("many_partitions")
def test_single_group_is_split_into_balanced_range_buckets(spark):
    sizes_df = (
        with_range_buckets(spark.range(8000).withColumn("part", lit(1)), ["part", "id"])
        .groupBy(RANGE_BUCKET)
        .count()
    )
    assert max(row["count"] for row in sizes_df.collect()) < 2000


@pytest.mark.usefixtures("many_partitions")
def test_auc_matches_brute_force_pairwise_auc(spark):
    rng = np.random.default_rng(2)
    group_scores = {
        0: 0.3 + rng.random(2000) * 1e-9,
        1: rng.random(600).round(1),
        2: rng.random(50),
    }
    labels = {
        group: (rng.random(len(p)) < 0.3) * (group < 2)
        for group, p in group_scores.items()
    }
    rows = [
        (group, int(y), float(p))
        for group in group_scores
        for y, p in zip(labels[group], group_scores[group])
    ]
    actual = collect_by_key(
        metrics.model_quality(
            create_local_dataframe(spark, rows, SCORED_SCHEMA), ["part"]
        ),
        "part",
    )
    for group in (0, 1):
        assert actual[group].auc == pytest.approx(
            brute_force_auc(labels[group], group_scores[group]), rel=1e-12
        )
    assert actual[2].auc is None
    for group, scores in group_scores.items():
        assert actual[group].mean_probability == pytest.approx(scores.mean())


def test_metrics_match_known_values_with_tied_scores(spark):
    rows = [(0, 0.1), (0, 0.4), (1, 0.4), (0, 0.5), (1, 0.5), (1, 0.9)]
    scored_df = create_local_dataframe(
        spark, rows, "is_default int, probability double"
    )
    actual = metrics.model_quality(scored_df).first()
    assert (actual.auc, actual.f1, actual.precision_score) == pytest.approx(
        (7 / 9, 2 / 3, 2 / 3)
    )
    assert metrics.confusion_cells(scored_df).collect() == [
        (0, 0, 2),
        (0, 1, 1),
        (1, 0, 1),
        (1, 1, 2),
    ]


def test_binned_auc_approximates_exact_auc(spark, medium_dir):
    actual = collect_by_key(evaluation.approx_roc_auc(spark, medium_dir), "score_day")
    expected = run_sql(evaluation_sql.DAILY_AUC, medium_dir).to_pylist()
    assert len(actual) == len(expected)
    for row in expected:
        assert actual[row["score_day"]].asDict() == row | {
            "auc": pytest.approx(row["auc"], abs=0.001)
        }


def test_lookup_too_large_to_broadcast_uses_salted_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(300).withColumn("key", least(col("id"), lit(5)))
    lookup_df = spark.range(1, 6).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    broadcast_df, salted_df = (
        join_lookup(df, lookup_df, ["key"], "id", max_bytes)
        for max_bytes in (10_000, 10)
    )
    assert collect_by_key(broadcast_df, "id") == collect_by_key(salted_df, "id")
    assert "Broadcast" in get_physical_plan(broadcast_df)
    assert "Broadcast" not in get_physical_plan(salted_df)


def test_salted_lookup_is_not_broadcast_even_when_highly_compressible(spark):
    lookup_df = spark.range(50).select(
        col("id").alias("key"), lit("same").alias("text")
    )
    joined_df = join_lookup(
        spark.range(300).withColumn("key", col("id") % 60), lookup_df, ["key"], "id", 10
    )
    assert sum(row.text == "same" for row in joined_df.collect()) == 250
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_collect_at_most_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3 levels"):
        runtime.collect_at_most(spark.range(4), 3, "levels")


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock(
        **{"sparkContext.master": "yarn", "conf.get.return_value": None}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.ensure_checkpoint_dir(cluster_session)
