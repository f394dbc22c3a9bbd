"""Tests comparing trees trained on binned blocks with MLlib estimators, using synthetic loans."""

import pickle
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from riskframe.models import boosting, early_stopping, fitting, risk_model
from riskframe.models.bagging import get_bootstrap_counts
from riskframe.models.binning import Bins, Block
from riskframe.models.cross_validation import cross_validate, assign_stratified_folds
from riskframe.models.families import (
    BALANCED_WEIGHT,
    POSITIVE_WEIGHT,
    BoostedSpec,
    Forest,
)
from riskframe.models.fitting import TrainingSet
from riskframe.models.risk_model import (
    configure_probability_output,
    with_feature_vector,
)
from riskframe.models.splitting import GrowingTree, Splits, TopSplits
from riskframe.operators import sampling
from tests.support import get_physical_plan


def make_training_set(spark, n_features, n_rows=3000):
    """Build a training set of zero-based integer features with cardinality low enough for one bin per value."""
    rng = np.random.default_rng(7)
    values = rng.integers(0, [30, 9, 2, 3, 17, 1][:n_features], (n_rows, n_features))
    loans_pdf = pd.DataFrame(values.astype(float)).add_prefix("x")
    labels = rng.random(n_rows) < 0.3 + 0.25 * np.sin(values.sum(axis=1) / 4)
    return TrainingSet.split(
        spark.createDataFrame(
            loans_pdf.assign(id=range(n_rows), is_default=labels.astype("int32"))
        )
    )


def assert_same_model(model, classifier, df):
    expected_model = replace(
        model, fitted=PipelineModel([configure_probability_output(classifier)])
    )
    scores_pdf = expected_model.score(model.score(df), "expected").toPandas()
    np.testing.assert_allclose(scores_pdf.probability, scores_pdf.expected, atol=1e-6)
    [stage] = model.fitted.stages
    assert stage.totalNumNodes == classifier.totalNumNodes > 5
    np.testing.assert_allclose(
        stage.featureImportances.toArray(),
        classifier.featureImportances.toArray(),
        atol=1e-6,
    )


def test_forest_tree_matches_mllib_on_same_bootstrap_sample(spark):
    data = make_training_set(spark, n_features=2)
    config = Forest(n_trees=1, max_depth=5)
    with data.examples() as examples:
        model = examples.fit_whole(config)
        bins, blocks = examples.binned_sets.of(examples.rows, data.n_train)
        blocks = blocks.collect()
    rows = np.hstack(
        [np.vstack([bins.unpack(block.words), block.labels]) for block in blocks]
    ).T
    counts = np.concatenate(
        [get_bootstrap_counts(block, data.seed, 0) for block in blocks]
    )
    assert len(rows) == data.n_train
    assert (counts.mean(), counts.var()) == pytest.approx((1, 1), abs=0.15)

    bootstrap_df = spark.createDataFrame(
        rows.repeat(counts, axis=0).tolist(), "x0 int, x1 int, is_default int"
    )
    weighted_df = with_feature_vector(bootstrap_df, data.layout).withColumn(
        BALANCED_WEIGHT, sampling.balanced_weight(data.train_sizes)
    )
    [estimator] = config.stages(2, data.seed)
    assert_same_model(
        model, estimator.setBootstrap(False).fit(weighted_df), bootstrap_df
    )


def test_training_data_is_binned_once_and_shared_across_trees(spark, monkeypatch):
    binned_rows, calls = fitting.binned_rows, []
    monkeypatch.setattr(
        fitting, "binned_rows", lambda *args: calls.append(args) or binned_rows(*args)
    )
    data = make_training_set(spark, n_features=6)
    with data.examples() as examples:
        examples.fit(Forest(n_trees=4, max_depth=1))
        blocks = examples.binned_sets.of(examples.rows, data.n_train).blocks
        assert blocks.is_cached
    assert len(calls) == 1 and not blocks.is_cached


def test_broadcasting_large_forest_preserves_scores(spark, monkeypatch):
    data = make_training_set(spark, n_features=6)
    model = replace(
        data.fit(Forest(n_trees=5, max_depth=4, n_groves=2)), odds_factor=0.5
    )
    input_dfs = [
        model.score(df, "expected")
        for df in (data.rows.drop("x1"), with_feature_vector(data.rows, data.layout))
    ]
    monkeypatch.setattr(risk_model, "MAX_TASK_NODES", 0)
    broadcast_model = replace(model)
    for df in input_dfs:
        scored_df = broadcast_model.score(df)
        assert "ArrowEvalPython" in get_physical_plan(
            scored_df
        ) and scored_df.columns == [*df.columns, "probability"]
        scores_pdf = scored_df.select("probability", "expected").toPandas()
        np.testing.assert_allclose(
            scores_pdf.probability, scores_pdf.expected, rtol=1e-12
        )


def test_boosting_without_subsampling_matches_mllib_across_lineage_resets(
    spark, monkeypatch
):
    monkeypatch.setattr(boosting, "_ROUNDS_PER_LINEAGE", 3)
    data = make_training_set(spark, n_features=6)
    config = BoostedSpec(n_trees=5, max_depth=4, row_share=1.0, feature_share=1.0)
    [estimator] = config.stages(6, data.seed)
    with data.examples() as examples:
        weighted_df = examples.rows.withColumn(
            POSITIVE_WEIGHT, sampling.positive_weight(data.train_sizes)
        )
        assert_same_model(
            examples.fit(config),
            estimator.fit(weighted_df),
            data.rows.where(col("split_name") == "train"),
        )


@pytest.mark.parametrize("top_levels", [0, 1, 4, 8])
def test_node_assignment_is_independent_of_precomputed_top_levels(top_levels):
    rng = np.random.default_rng(3)
    n_bins = np.array([32, 9, 2, 3, 17, 32, 32, 32, 20])
    bins = Bins.of_borders([np.arange(n - 1) + 0.5 for n in n_bins])
    values = rng.integers(0, n_bins, (1003, len(n_bins))).T
    tree = GrowingTree()
    for _ in range(10):
        n_frontier = len(tree.left) - tree.first_open
        features = rng.integers(len(n_bins), size=n_frontier)
        totals = np.zeros((3, n_frontier))
        gains = np.arange(n_frontier) % 3 < 2
        tree.add_level(
            Splits(features, rng.integers(n_bins[features] - 1), gains, totals, totals)
        )
    row_indices = np.arange(0, 1003, 2)
    expected = np.zeros_like(row_indices)
    for _ in range(10):
        goes_right = (
            values[tree.feature[expected], row_indices] > tree.last_left_bin[expected]
        ) & (tree.gain[expected] > 0)
        expected = tree.left[expected] + goes_right

    for layout, words in (
        (bins, bins.pack(values)),
        (bins.unpacked, bins.unpack(bins.pack(values))),
    ):
        routes = tree.routes(layout, top_levels)
        block = Block(0, words, np.zeros(1003, np.uint8))
        top_splits = TopSplits([GrowingTree().routes(layout, top_levels), routes])
        assert (
            routes.reached(
                block, row_indices, top_splits.sides(block)[top_splits.places[1]]
            ).tolist()
            == expected.tolist()
        )


def test_grid_search_trains_only_largest_forest_and_matches_separate_fits(
    spark, monkeypatch
):
    grow_forest, estimators = fitting.grow_forest, []
    monkeypatch.setattr(
        fitting,
        "grow_forest",
        lambda *args: estimators.append(args[1]) or grow_forest(*args),
    )
    grid = [
        Forest(n_trees, depth, n_groves=2) for depth in (2, 4) for n_trees in (1, 5)
    ]
    with make_training_set(spark, n_features=6).examples() as examples:
        validation_df = cross_validate(examples, grid, n_folds=2).rows.where("fold = 1")
        assert sum(estimator.getNumTrees() for estimator in estimators) == 2 * 5
        train_examples = examples.where(assign_stratified_folds(examples.rows, 2) != 1)
        for i, config in enumerate(grid):
            score_pairs = (
                train_examples.fit(config)
                .score(validation_df)
                .select("probability", col("grid_probabilities")[i])
                .collect()
            )
            np.testing.assert_allclose(*np.array(score_pairs).T, rtol=1e-12)


def test_boosting_state_is_under_30_bytes_per_row_with_50_features():
    n_bins = [32] * 20 + [2] * 30
    bins = Bins.of_borders([np.arange(n - 1) + 0.5 for n in n_bins])
    values = np.random.default_rng(5).integers(0, n_bins, (10_000, 50)).T
    state = boosting._start_round(
        0, [], 0.8, 42, Block(0, bins.pack(values), np.zeros(10_000, np.uint8))
    )
    assert (bins.unpack(state.block.words) == values).all()
    assert len(pickle.dumps(state)) < 30 * 10_000


@pytest.mark.parametrize(
    "recipe",
    [
        BoostedSpec(3, 3),
        BoostedSpec(2, 1, min_leaf_rows=5000),
        Forest(3, 4, n_groves=2),
    ],
)
def test_large_ensemble_uses_vectorized_scoring_and_round_trips(
    spark, monkeypatch, tmp_path, recipe
):
    data = make_training_set(spark, n_features=6)
    model = data.fit(recipe)
    model.save(spark, str(tmp_path))
    expected_df = model.score(data.rows, "expected")
    monkeypatch.setattr(risk_model, "MAX_TASK_TREES", 1)
    scored_df = risk_model.RiskModel.load(spark, str(tmp_path)).score(
        replace(model).score(expected_df), "reloaded"
    )
    assert "ArrowEvalPython" in get_physical_plan(scored_df)
    scores_pdf = scored_df.toPandas()
    np.testing.assert_allclose(scores_pdf.probability, scores_pdf.expected, rtol=1e-12)
    assert list(scores_pdf.reloaded) == list(scores_pdf.probability)


def test_early_stopping_scores_all_rounds_in_one_vectorized_pass(spark, monkeypatch):
    model_quality = early_stopping.model_quality
    captured_dfs = []
    monkeypatch.setattr(
        early_stopping,
        "model_quality",
        lambda *args: captured_dfs.append(args[0]) or model_quality(*args),
    )
    data = make_training_set(spark, n_features=6)
    model = data.fit(BoostedSpec(n_trees=3, max_depth=2))
    holdout_df = with_feature_vector(data.test_rows, data.layout)
    _, aucs = early_stopping.apply_early_stopping(model, holdout_df, patience=3)
    assert "ArrowEvalPython" in get_physical_plan(captured_dfs[0])
    assert aucs[2:] == pytest.approx(
        [model_quality(model.score(holdout_df)).first().auc]
    )
