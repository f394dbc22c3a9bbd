"""Tests for training jobs using small ensembles: holdout metrics, exact save/load round trips and run tracking."""

from dataclasses import replace
from math import sqrt
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, when
from riskframe.models.early_stopping import find_best_round, apply_early_stopping
from riskframe.models.families import BoostedSpec, Forest, LinearSpec
from riskframe.models.fitting import TrainingSet, assign_fold
from riskframe.models.linear import fit_logistic
from riskframe.models.risk_model import RiskModel, with_feature_vector
from riskframe.operators.applications import request_applications
from riskframe.operators.tree_scoring import contributions, with_probability
from riskframe.plans import model_studies, training
from riskframe.plans.preparation import preprocess, split_loans
from riskframe.queries.training import fit_linear_model
from riskframe.runtime import create_local_dataframe
from riskframe.sources.run_history import read_runs
from riskframe.sources.tables import load_table
from riskframe.sources.tree_models import load_tree_model
from tests.support import brute_force_auc, read_json_lines, collect_by_key

FOREST_CONFIG = Forest(n_trees=21, max_depth=6)
BOOSTING_CONFIG = BoostedSpec(n_trees=8, max_depth=3)


@pytest.fixture(scope="module")
def auc_floor(clean_table):
    """Return the baseline AUC of the interest rate alone, minus a margin for test set sampling error."""
    loans_pdf = clean_table.select("is_default", "int_rate").toPandas()
    return brute_force_auc(loans_pdf.is_default, loans_pdf.int_rate) - 2 / sqrt(
        len(loans_pdf) / 5
    )


@pytest.mark.parametrize(
    ("job", "recipe"),
    [(training.train_forest, FOREST_CONFIG), (training.train_boosted, BOOSTING_CONFIG)],
)
def test_model_is_evaluated_logged_saved_and_servable(
    spark, clean_table, auc_floor, tmp_path, job, recipe
):
    result = job(clean_table, str(tmp_path), recipe)

    scored_pdf = result.scored.toPandas()
    test_pdf = scored_pdf[scored_pdf.split_name == "test"]
    assert len(scored_pdf) == clean_table.count()
    assert (
        test_pdf.is_default.value_counts() - scored_pdf.is_default.value_counts() / 5
    ).abs().max() <= 0.5
    [run] = read_runs(spark, str(tmp_path / "runs")).collect()
    assert (run.framework, run.run_status) == (recipe.family, "FINISHED")
    assert dict(run.params)["n_trees"] == str(recipe.n_trees)
    assert run.auc == pytest.approx(
        brute_force_auc(test_pdf.is_default, test_pdf.probability)
    )
    assert run.auc > auc_floor
    assert run.recall_score == pytest.approx(
        (test_pdf[test_pdf.is_default == 1].probability >= 0.5).mean()
    )
    assert run.recall_score > 0.4
    reports_dir = tmp_path / "reports" / run.run_id
    assert sum(
        cell["n_loans"] for cell in read_json_lines(reports_dir / "confusion_matrix")
    ) == len(test_pdf)
    assert len(read_json_lines(reports_dir / "importances")) == 20

    published_df = model_studies.publish_trees(
        spark, run.model_path, str(tmp_path / "trees")
    )
    tree_model = load_tree_model(published_df, recipe.family)
    reloaded_df = RiskModel.load(spark, run.model_path).score(clean_table)
    contributions_col = contributions(clean_table, tree_model).alias("parts")
    rescored_pdf = (
        with_probability(reloaded_df, tree_model, "served")
        .select("probability", "served", contributions_col)
        .toPandas()
    )
    assert sorted(rescored_pdf.probability) == sorted(scored_pdf.probability)
    np.testing.assert_allclose(
        rescored_pdf.served, rescored_pdf.probability, atol=1e-12
    )
    raw_output = (
        rescored_pdf.served
        if recipe is FOREST_CONFIG
        else np.log(rescored_pdf.served / (1 - rescored_pdf.served))
    )
    np.testing.assert_allclose(
        tree_model.base_value + rescored_pdf.parts.map(sum), raw_output, atol=1e-9
    )


@pytest.mark.parametrize(
    ("job", "recipe"),
    [
        (training.train_forest, Forest(8, 3)),
        (training.train_boosted, BoostedSpec(2, 3)),
    ],
)
def test_logged_params_match_fitted_model_on_small_dataset(
    spark, clean_table, tmp_path, job, recipe
):
    stages = job(
        clean_table.where("id % 12 = 0"), str(tmp_path), recipe
    ).model.fitted.stages
    logged_params = dict(read_runs(spark, str(tmp_path / "runs")).first().params)
    assert {
        (stage.getMinInstancesPerNode(), stage.getMaxDepth()) for stage in stages
    } == {(int(logged_params["min_leaf_rows"]), int(logged_params["max_depth"]))}
    assert sum(stage.getNumTrees for stage in stages) == int(logged_params["n_trees"])
    assert len(stages) == int(logged_params.get("n_groves", 1))


def test_forest_is_independent_of_default_parallelism(clean_table, monkeypatch):
    data = TrainingSet.split(clean_table)
    importances = []
    for cores in (1, 500):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        importances.append(
            [
                stage.featureImportances.toArray()
                for stage in data.fit(Forest(40, 2)).fitted.stages
            ]
        )
    np.testing.assert_allclose(*importances)


def test_training_error_is_logged_as_failed_run(spark, clean_table, tmp_path):
    with pytest.raises(ValueError, match="both paid and defaulted"):
        training.train_forest(
            clean_table.where("is_default = 0"), str(tmp_path), FOREST_CONFIG
        )
    [run] = read_runs(spark, str(tmp_path / "runs")).collect()
    assert (run.run_status, run.auc) == ("FAILED", None)


def test_fit_is_independent_of_row_order_and_test_labels(clean_table):
    data = TrainingSet.split(clean_table)
    repartitioned = TrainingSet.split(clean_table.repartition(3))
    flipped_label = when(col("split_name") == "test", 1 - col("is_default")).otherwise(
        col("is_default")
    )
    relabeled = replace(
        repartitioned, rows=repartitioned.rows.withColumn("is_default", flipped_label)
    )
    first, second = (
        dataset.fit(Forest(n_trees=3, max_depth=3)).fitted.stages[-1]
        for dataset in (data, relabeled)
    )
    np.testing.assert_allclose(
        first.featureImportances.toArray(), second.featureImportances.toArray()
    )


def test_training_reuses_existing_train_test_split(spark, small_dir, tmp_path):
    split_df, _ = split_loans(
        load_table(spark, small_dir, "loans"), str(tmp_path), test_fraction=0.4
    )
    data = TrainingSet.split(preprocess(split_df, str(tmp_path)).table)
    assert (
        data.test_rows.select("id")
        .exceptAll(split_df.where("split_name = 'test'").select("id"))
        .isEmpty()
    )
    assert data.test_fraction == pytest.approx(0.4, abs=0.03)
    assert "split_name" not in data.fit(LinearSpec()).layout.names


def test_folds_are_assigned_per_row_without_id_column(clean_table):
    data = TrainingSet.split(clean_table.drop("id"))
    fold_sizes = [
        row["count"]
        for row in data.rows.groupBy(assign_fold(3, seed=1)).count().collect()
    ]
    assert fold_sizes == pytest.approx([clean_table.count() / 3] * 3, rel=0.1)


@pytest.mark.parametrize(
    ("aucs", "best"),
    [
        ([0.6], 1),
        ([0.6, 0.6, 0.6, 0.9], 1),
        ([0.6, 0.5, 0.7, 0.7, 0.6, 0.9], 3),
        ([0.5, 0.6], 2),
    ],
)
def test_early_stopping_respects_patience(aucs, best):
    assert find_best_round(aucs, patience=2) == best


def test_reloaded_early_stopped_model_matches_fit_with_fewer_rounds(
    spark, clean_table, tmp_path
):
    data = TrainingSet.split(clean_table)
    overfit_config = BoostedSpec(10, 4, learning_rate=1.0, min_leaf_rows=1)
    stopped_model, aucs = apply_early_stopping(
        data.fit(overfit_config),
        with_feature_vector(data.test_rows, data.layout),
        patience=2,
    )
    n_trees = stopped_model.fitted.stages[-1].getNumTrees
    assert len(aucs) == n_trees + 2 < 10
    stopped_model.save(spark, str(tmp_path))
    refit_model = data.fit(replace(overfit_config, n_trees=n_trees))
    test_pdf = refit_model.score(
        RiskModel.load(spark, str(tmp_path)).score(data.test_rows), "expected"
    ).toPandas()
    np.testing.assert_allclose(test_pdf.probability, test_pdf.expected)
    assert brute_force_auc(test_pdf.is_default, test_pdf.probability) == pytest.approx(
        max(aucs)
    )


def test_tuning_selects_best_mean_auc_across_stratified_folds(
    spark, clean_table, auc_floor, tmp_path
):
    scored_pdf = model_studies.tune_forest(
        clean_table, str(tmp_path), depths=(1, 5), sizes=(8,)
    ).toPandas()
    train_pdf = scored_pdf.dropna(subset="fold")
    test_pdf = scored_pdf[scored_pdf.fold.isna()]
    assert (
        len(scored_pdf) == clean_table.count()
        and test_pdf.grid_probabilities.isna().all()
    )
    assert (
        train_pdf.groupby("is_default")
        .fold.agg(lambda folds: np.ptp(folds.value_counts()))
        .max()
        <= 1
    )
    mean_aucs = [
        np.mean(
            [
                brute_force_auc(f.is_default, f.grid_probabilities.str[i])
                for _, f in train_pdf.groupby("fold")
            ]
        )
        for i in range(2)
    ]
    [summary] = (
        scored_pdf[["best_depth", "best_trees", "cv_auc", "test_auc"]]
        .drop_duplicates()
        .to_numpy()
    )
    test_auc = brute_force_auc(test_pdf.is_default, test_pdf.probability)
    assert (
        summary
        == pytest.approx([(1, 5)[np.argmax(mean_aucs)], 8, max(mean_aucs), test_auc])
        and test_auc > auc_floor
    )
    assert len(read_json_lines(tmp_path / "fold_aucs")) == 6
    assert read_runs(spark, str(tmp_path / "runs")).first().auc == pytest.approx(
        test_auc
    )


def test_published_forest_contributions_sum_to_fitted_probabilities(
    spark, small_dir, tmp_path
):
    loans_df = load_table(spark, small_dir, "loans").withColumn(
        "open_rv_12m", col("id") % 5
    )
    requests_df = load_table(spark, small_dir, "score_requests")
    model_dir = str(tmp_path / "model")
    explanations = model_studies.train_and_explain(
        loans_df, requests_df, model_dir, str(tmp_path), FOREST_CONFIG
    ).collect()
    scored_df = RiskModel.load(spark, f"{model_dir}/saved").score(
        request_applications(requests_df)
    )
    expected = pytest.approx(
        dict(scored_df.select("request_id", "probability").collect()), abs=1e-9
    )
    assert {row.request_id: row.probability for row in explanations} == expected
    assert {
        row.request_id: row.base_value + sum(row.contributions) for row in explanations
    } == expected
    assert "open_rv_12m" in explanations[0].features


def test_comparison_reuses_clean_table_and_matches_run_history(
    spark, small_dir, tmp_path
):
    output = str(tmp_path)
    loans_df = load_table(spark, small_dir, "loans")
    with pytest.raises(FileNotFoundError):
        training.train_and_compare(spark, output, loans_df, skip=("cleaning",))
    results = training.train_and_compare(
        spark, output, loans_df, ("automl",), FOREST_CONFIG, BOOSTING_CONFIG
    ).collect()
    runs = collect_by_key(read_runs(spark, str(tmp_path / "runs")), "framework")
    assert {row.framework: row.auc for row in results} == {
        name: run.auc for name, run in runs.items()
    }
    assert [row.is_best for row in results] == [True, False]
    assert results[0].auc >= results[1].auc
    assert all(Path(run.model_path).is_dir() for run in runs.values())

    rerun_df = training.train_and_compare(
        spark, output, loans_df.limit(0), ("automl", "boosted"), FOREST_CONFIG
    )
    assert rerun_df.first().auc == runs["forest"].auc


def test_boosting_curve_matches_auc_of_model_with_fewer_trees(clean_table, tmp_path):
    curve_df = model_studies.boosting_curve(
        clean_table, str(tmp_path), every=3, boosted=BOOSTING_CONFIG
    )
    points = collect_by_key(curve_df, "n_trees")
    assert sorted(points) == [1, 4, 7, 8]
    data = TrainingSet.split(clean_table)
    test_pdf = (
        data.fit(replace(BOOSTING_CONFIG, n_trees=4)).score(data.test_rows).toPandas()
    )
    assert points[4].n_test == len(test_pdf)
    assert points[4].test_auc == pytest.approx(
        brute_force_auc(test_pdf.is_default, test_pdf.probability)
    )


def test_feature_importances_are_normalized_and_ranked(clean_table, tmp_path):
    pdf = model_studies.compare_importances(
        clean_table, str(tmp_path), 100, FOREST_CONFIG, BOOSTING_CONFIG
    ).toPandas()
    assert set(pdf.framework) == {"forest", "boosted"}
    for _, group in pdf.sort_values("place").groupby("framework"):
        assert group.importance.sum() == pytest.approx(1)
        assert (
            group.importance.is_monotonic_decreasing
            and group.scaled_importance.iloc[0] == 1
        )
        assert group.feature.is_unique and not {"id", "is_default"} & set(group.feature)


def test_stacked_model_is_comparable_to_base_models_and_round_trips(
    spark, clean_table, auc_floor, tmp_path
):
    scored_pdf = model_studies.train_stack(clean_table, str(tmp_path)).toPandas()
    test_pdf = scored_pdf[scored_pdf.split_name == "test"]
    stacked_auc, *base_aucs = (
        brute_force_auc(test_pdf.is_default, test_pdf[name])
        for name in ("probability", "p_forest", "p_boosted", "p_linear")
    )
    assert stacked_auc > max(auc_floor, max(base_aucs) - 0.02)
    reloaded_pdf = (
        RiskModel.load(spark, str(tmp_path / "model")).score(clean_table).toPandas()
    )
    assert sorted(reloaded_pdf.probability) == sorted(scored_pdf.probability)


def test_request_scores_are_unchanged_after_model_reload(
    spark, clean_table, small_dir, auc_floor, tmp_path
):
    requests_df = load_table(spark, small_dir, "score_requests")
    extra_feature_df = clean_table.withColumn("open_rv_12m", col("id") % 3.0)
    scores_pdf = model_studies.verify_model_reload(
        extra_feature_df, requests_df, str(tmp_path), FOREST_CONFIG
    ).toPandas()
    assert (
        scores_pdf.request_id.is_unique and scores_pdf.probability.between(0, 1).all()
    )
    assert list(scores_pdf.probability) == list(scores_pdf.probability_before)
    assert read_json_lines(tmp_path / "test_quality")[0]["auc"] > auc_floor


def test_linear_model_matches_maximum_likelihood_estimate(
    spark, medium_dir, clean_table
):
    clean_pdf = clean_table.toPandas()
    x = clean_pdf.loc[:, "loan_amnt":"credit_age_years"].to_numpy(float)
    x = np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) / x.std(axis=0)])
    weights = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.pinv(x.T * (p * (1 - p)) @ x, rcond=1e-12) @ (
            x.T @ (clean_pdf.is_default - p)
        )
    actual_pdf = (
        fit_linear_model(spark, medium_dir)
        .toPandas()
        .sort_values(["id", "probability"])
    )
    np.testing.assert_allclose(
        actual_pdf.probability,
        clean_pdf.assign(p=p).sort_values(["id", "p"]).p,
        atol=1e-8,
    )


def test_logistic_regression_handles_perfect_separation(spark):
    rows = [(int(n > 4), float(n), 3.0, 2.0 * n) for n in range(10)]
    df = create_local_dataframe(
        spark, rows, "is_default int, x double, constant double, twice double"
    ).coalesce(1)
    model = fit_logistic(df, ["constant", "x", "twice"])
    assert (model.coefficients["constant"], model.coefficients["twice"]) == (0, 0)
    assert [round(row[0]) for row in df.select(model.probability()).collect()] == [
        0
    ] * 5 + [1] * 5


@pytest.mark.parametrize(("labels", "rate"), [([0, 0, 0, 1], 0.25), ([1], 1.0)])
def test_linear_model_predicts_base_rate_when_features_are_constant(
    spark, labels, rate
):
    df = create_local_dataframe(
        spark, [(label, 3.0) for label in labels], "is_default int, x double"
    )
    assert df.select(fit_logistic(df, ["x"]).probability()).first()[0] == pytest.approx(
        rate
    )
