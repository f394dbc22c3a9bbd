"""Tests for request parsing, scoring and Shapley values, using synthetic valid and malformed payloads."""

import json
from itertools import combinations
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.functions import tree_expression, tree_math
from riskframe.operators import applications, tree_scoring
from riskframe.operators.cleaning import build_loan_features
from riskframe.operators.encoding import SERVING_LAYOUT
from riskframe.plans import scoring
from riskframe.queries import explanation
from riskframe.runtime import create_local_dataframe
from riskframe.sources.tables import load_table
from riskframe.sources.traffic import REQUEST_SCHEMA
from riskframe.sources.tree_models import TreeModel, load_tree_model
from tests.support import get_physical_plan, collect_by_key, make_dataframe

FEATURES = ("a", "b", "c", "d", "e")
TREE_SCHEMA = (
    "tree_id bigint, model_name string, nodes array<struct<split_feature: string, threshold: double, "
    "left_child: int, right_child: int, cover: double, leaf_value: double>>"
)


def make_requests_df(spark, payloads):
    rows = (
        {"request_id": n, "endpoint_id": 1, "payload": payload}
        for n, payload in enumerate(payloads)
    )
    return make_dataframe(spark, rows, REQUEST_SCHEMA)


def make_random_tree(rng, depth):
    """Return the nodes of a random decision tree, root first. Split features often repeat along a path."""
    nodes = []

    def build_subtree(remaining_depth, cover):
        node_index = len(nodes)
        nodes.append({"cover": cover})
        if not remaining_depth or (remaining_depth < depth - 1 and rng.random() < 0.25):
            nodes[node_index]["leaf_value"] = rng.normal()
            return node_index
        left_fraction = rng.uniform(0.01, 0.99)
        nodes[node_index] |= {
            "split_feature": str(rng.choice(FEATURES)),
            "threshold": float(rng.integers(0, 4)),
            "left_child": build_subtree(remaining_depth - 1, cover * left_fraction),
            "right_child": build_subtree(
                remaining_depth - 1, cover * (1 - left_fraction)
            ),
        }
        return node_index

    build_subtree(depth, 1000.0)
    return nodes


def compute_expected_output(nodes, row, coalition, node_index=0):
    """Return the tree's expected output given only the row's values for the features in ``coalition``."""
    node = nodes[node_index]
    if "leaf_value" in node:
        return node["leaf_value"]
    children = (node["left_child"], node["right_child"])
    if node["split_feature"] in coalition:
        value = row[node["split_feature"]]
        return compute_expected_output(
            nodes, row, coalition, children[value is None or value > node["threshold"]]
        )
    return (
        sum(
            nodes[child]["cover"]
            * compute_expected_output(nodes, row, coalition, child)
            for child in children
        )
        / node["cover"]
    )


def compute_exact_shapley_value(nodes, row, feature):
    other_features = [name for name in FEATURES if name != feature]
    return sum(
        (
            compute_expected_output(nodes, row, {*coalition, feature})
            - compute_expected_output(nodes, row, coalition)
        )
        / (len(FEATURES) * comb(len(other_features), size))
        for size in range(len(FEATURES))
        for coalition in combinations(other_features, size)
    )


def test_large_batch_shares_lookups_across_leaves_and_gives_exact_shapley_values(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    nodes = make_random_tree(rng, depth=8)
    model = load_tree_model(
        make_dataframe(
            spark, [{"tree_id": 0, "model_name": "forest", "nodes": nodes}], TREE_SCHEMA
        )
    )
    batch = rng.choice([0, 1, 2, 3, 4, np.nan], (len(model.features), 20_000))
    original_lookup = tree_math._lookup_table
    lookup_calls = []
    monkeypatch.setattr(
        tree_math,
        "_lookup_table",
        lambda *args: lookup_calls.append(args[1]) or original_lookup(*args),
    )
    shap_values = np.zeros_like(batch)
    tree_math.add_shapley_values(model.trees[0], batch, shap_values, {})
    assert np.mean([len(rows) for rows in lookup_calls]) < 20_000 / 4
    for values, actual in zip(batch.T[:20].tolist(), shap_values.T):
        row = {
            name: None if np.isnan(value) else value
            for name, value in zip(model.features, values)
        }
        assert actual == pytest.approx(
            [compute_exact_shapley_value(nodes, row, name) for name in row], abs=1e-12
        )


def test_large_batches_are_sized_by_row_count_not_shuffle_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 2000)
    batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    cores = spark.sparkContext.defaultParallelism
    original_batch_size = spark.conf.get(batch_size_key)
    model = TreeModel("forest", FEATURES, ())
    for max_rows, n_partitions in ((100, cores), (100_000 * cores, 2 * cores)):
        with tree_scoring.in_large_batches(spark.range(100), max_rows, model) as df:
            assert df.rdd.getNumPartitions() == n_partitions
            assert int(spark.conf.get(batch_size_key)) >= max_rows / n_partitions
    assert spark.conf.get(batch_size_key) == original_batch_size


def test_only_strictly_valid_json_is_accepted(spark):
    expected_statuses = {
        ' {"data": {"dti": " 1e1 "}}\n': "ok",
        '{"data": {"dti": null}, "seal": "x"}': "ok",
        '{"data": {"dti": ""}}': "bad_number",
        '{"data": {"dti": [1]}}': "bad_number",
        '{"data": {"dti": "5%"}}': "bad_number",
        '{"data": {"dti": NaN}}': "malformed",
        '{"data": {"dti": 01}}': "malformed",
        '{"data": {"term": 60.}}': "malformed",
        r'{"data": {"term": "\u0e9"}}': "malformed",
        '{}],"items":[{},{"data": {}}': "malformed",
        '{"data": {"dti": 1,}}': "malformed",
        '{"data": {}} trailing': "malformed",
        '{"data": {}}]': "malformed",
        '{"data": {}},{"seal": 0}': "malformed",
        '{"data": {}}{"data": {}}': "malformed",
        '{"data": {"dti": 1}': "malformed",
        '{"data": {}, "more": [1': "malformed",
        '{"data": "{}"}': "malformed",
        "{'data': {}}": "malformed",
        "null": "malformed",
        "": "malformed",
        None: "malformed",
    }
    parsed = applications.parse_payloads(
        make_requests_df(spark, expected_statuses)
    ).collect()
    assert (
        dict(zip(expected_statuses, (row.request_status for row in parsed)))
        == expected_statuses
    )


def test_malformed_payload_detection_matches_python_json_parser(spark):
    valid_payload = '{"data": {"dti": -0.5e2, "term": 6.0, "grade": "\\"\\u00e9", "x": [1, {"a": null}]}, "m": true}'
    offsets = range(len(valid_payload) + 1)
    payloads = [
        *(valid_payload[:i] for i in offsets),
        *(valid_payload[:i] + valid_payload[i + 1 :] for i in offsets),
        *(
            valid_payload[:i] + char + valid_payload[i:]
            for i in offsets
            for char in '{}[],:"\\0.\n'
        ),
    ]

    def is_malformed(payload):
        try:
            return not isinstance(json.loads(payload).get("data"), dict)
        except ValueError:
            return True

    parsed = applications.parse_payloads(make_requests_df(spark, payloads)).collect()
    assert [row.request_status == "malformed" for row in parsed] == list(
        map(is_malformed, payloads)
    )


@pytest.mark.parametrize("name", ["term", r"\u0074er\u006D"])
def test_numeric_literal_in_string_field_is_preserved_verbatim(spark, name):
    literals = ["60", "60.50", "-1e2", "12345678.5", "-0"]
    requests_df = make_requests_df(
        spark, [f'{{"data": {{"{name}" : {number}}}}}' for number in literals]
    )
    assert [
        row.term for row in applications.parse_payloads(requests_df).collect()
    ] == literals


def test_builds_features_for_empty_and_populated_requests(spark, tmp_path):
    request_data = {
        "loan_amnt": 15000,
        "annual_inc": 65000,
        "grade": "c",
        "earliest_cr_line": "2010-01-01",
    }
    requests_df = make_requests_df(
        spark, ['{"data": {}}', json.dumps({"data": request_data}), "junk"]
    )
    features_df = scoring.build_request_features(requests_df, str(tmp_path))
    assert features_df.columns == ["request_id", *SERVING_LAYOUT.names]
    empty, populated = sorted(features_df.collect())
    indicators = [name for name in SERVING_LAYOUT.indicators if empty[name]]
    assert indicators == ["home_ownership_RENT", "purpose_other"]
    assert (empty.credit_age_years, empty.dti, populated.grade_C) == (10, 15, 1)
    assert (populated.loan_to_income, populated.credit_age_years) == pytest.approx(
        (0.230769, 8.999316), abs=1e-6
    )


def test_rejected_requests_are_quarantined_once(spark, small_dir, tmp_path):
    requests_df = make_requests_df(
        spark, ['{"data": {}}', '{"data": {"dti": "high"}}', "junk"]
    )
    trees_df = load_table(spark, small_dir, "model_trees")
    for _ in range(2):
        scores_df = scoring.score_requests(
            requests_df.union(requests_df), trees_df, str(tmp_path)
        )
    assert [row.risk_tier is not None for row in sorted(scores_df.collect())] == [
        True,
        False,
        False,
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "reason", "payload"
    )
    assert dict(quarantine_df.collect()) == {
        "bad_number": '{"data": {"dti": "high"}}',
        "malformed": "junk",
    }
    assert quarantine_df.count() == 2


@pytest.mark.parametrize("name", ["forest", "boosted"])
def test_shapley_values_match_brute_force(spark, configure, name):
    rng = np.random.default_rng(3)
    trees = [make_random_tree(rng, depth) for depth in (0, 1, 2, 3, 5, 8)]
    trees_df = create_local_dataframe(
        spark, [(n, name, nodes) for n, nodes in enumerate(trees)], TREE_SCHEMA
    )
    model = load_tree_model(trees_df, name)
    values = [
        [None if v == 5 else float(v) for v in row]
        for row in rng.integers(0, 6, (12, 5))
    ]
    features_df = create_local_dataframe(
        spark, values, ", ".join(f"{feature} double" for feature in FEATURES)
    )
    # Force two Arrow batches in one task so the second reuses the lookup tables cached by the first.
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 8)
    scored_df = tree_scoring.with_probability(features_df.coalesce(1), model, "p")
    explained_df = scored_df.withColumn(
        "parts", tree_scoring.compute_attributions(features_df, model)
    )
    divisor = len(trees) if name == "forest" else 1
    for row in explained_df.collect():
        expected = {
            f: sum(compute_exact_shapley_value(t, row, f) for t in trees) / divisor
            for f in FEATURES
        }
        assert dict(row.parts) == pytest.approx(expected, abs=1e-12)
        output = model.base_value + sum(expected.values())
        assert row.p == pytest.approx(
            output if name == "forest" else 1 / (1 + np.exp(-output))
        )


@pytest.mark.parametrize("name", ["forest", "boosted"])
def test_udf_fallback_for_large_model_matches_compiled_scores(
    spark, sparse_dir, monkeypatch, name
):
    loans_df = build_loan_features(load_table(spark, sparse_dir, "loans"))
    model = load_tree_model(load_table(spark, sparse_dir, "model_trees"), name)
    compiled_df = tree_scoring.with_probability(loans_df, model, "compiled")
    monkeypatch.setattr(tree_expression, "MAX_NODES", 0)
    comparison_df = tree_scoring.with_probability(compiled_df, model, "batched")
    assert "Python" not in get_physical_plan(
        compiled_df
    ) and "ArrowEvalPython" in get_physical_plan(comparison_df)
    assert all(
        compiled == batched
        for compiled, batched in comparison_df.select("compiled", "batched").collect()
    )


def test_load_tree_model_raises_on_unknown_model(spark, small_dir):
    with pytest.raises(ValueError, match="No saved model"):
        load_tree_model(load_table(spark, small_dir, "model_trees"), "other")


@pytest.fixture(scope="module")
def shap(spark, rough_dir):
    return explanation.shap_values(spark, rough_dir).toPandas()


def test_contributions_and_base_value_sum_to_probability(spark, rough_dir, shap):
    applications_df = applications.request_applications(
        load_table(spark, rough_dir, "score_requests")
    )
    forest = load_tree_model(load_table(spark, rough_dir, "model_trees"))
    scores = dict(
        tree_scoring.with_probability(applications_df, forest)
        .select("request_id", "probability")
        .collect()
    )
    totals = (
        shap.groupby("request_id").contribution.sum() + shap.base_value.unique().item()
    )
    assert totals.to_dict() == pytest.approx(scores, abs=1e-12)
    assert len(shap) == len(scores) * len(forest.features)


def test_global_importance_is_mean_absolute_contribution(spark, rough_dir, shap):
    importance_pdf = (
        explanation.global_shap_importance(spark, rough_dir)
        .toPandas()
        .sort_values("place")
    )
    forest_pdf = importance_pdf[importance_pdf.model_name == "forest"]
    expected = (
        shap.contribution.abs()
        .groupby(shap.feature)
        .mean()
        .sort_values(ascending=False)
    )
    assert list(forest_pdf.feature) == list(expected.index)
    assert list(forest_pdf.mean_abs_contribution) == pytest.approx(list(expected))
    shares = importance_pdf.groupby("model_name").impact_share.sum()
    assert shares.to_dict() == pytest.approx({"forest": 1, "boosted": 1})


def test_briefs_include_decision_risk_factors_and_policy_references(
    spark, rough_dir, shap
):
    briefs = collect_by_key(
        explanation.explain_decisions(spark, rough_dir), "request_id"
    )
    parsed_df = applications.deduplicate_requests(
        load_table(spark, rough_dir, "score_requests")
    )
    assert set(briefs) == {
        row.request_id
        for row in parsed_df.where(F.size("missing_required") == 0).collect()
    }
    keywords = load_table(spark, rough_dir, "policy_keywords").collect()
    documents = collect_by_key(load_table(spark, rough_dir, "policy_docs"), "file_name")

    for request_id, row in briefs.items():
        contributions = dict(
            shap[shap.request_id == request_id][["feature", "contribution"]].to_numpy()
        )
        assert (
            row.factors
            == sorted(
                contributions, key=lambda name: (-abs(contributions[name]), name)
            )[:5]
        )
        assert row.risk_raising == [
            name for name in row.factors if contributions[name] > 0
        ]
        files = {
            file
            for keyword, file in keywords
            if any(keyword in f.lower() for f in row.factors)
        }
        assert row.policy_files == sorted(files or {"general.txt"})
        assert row.missing_files == [
            name for name in row.policy_files if name not in documents
        ]
        _, summary, factors, policies, steps = row.brief.split("### ")
        assert summary.startswith(f"Decision Summary\n{row.recommendation}")
        assert f"{row.default_probability:.4f}" in summary
        assert factors.startswith("Key Risk Factors") and all(
            name in factors for name in row.factors
        )
        assert policies.startswith("Policy References") and all(
            name in policies for name in files
        )
        assert steps.startswith("Recommended Next Steps\n- ")
