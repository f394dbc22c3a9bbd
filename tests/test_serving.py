"""Tests for scoring responses and multi-endpoint serving, using synthetic data and hand-computed results."""

import json
from collections import defaultdict
from itertools import groupby
from math import exp
from operator import attrgetter

import pytest
from pyspark.sql.functions import spark_partition_id
from riskframe.operators.serving import (
    route_requests,
    score_routed,
    get_unscored_requests,
    with_model_family,
)
from riskframe.plans import promotion, scoring, serving
from riskframe.queries import explanation, streams
from riskframe.queries import scoring as scoring_queries
from riskframe.runtime import materialize, create_local_dataframe
from riskframe.sources.saved_models import load_model_components
from riskframe.sources.tables import load_table
from riskframe.sources.traffic import REQUEST_SCHEMA
from tests.support import read_json_lines, collect_by_key, make_dataframe
from tests.test_scoring import TREE_SCHEMA, make_requests_df

PAYLOAD = '{"data": {"dti": 30, "grade": "b"}}'


def make_stump(feature, threshold, left_value, right_value):
    """Build a decision stump whose left leaf covers 75% of the training rows."""
    split = {
        "split_feature": feature,
        "threshold": threshold,
        "left_child": 1,
        "right_child": 2,
        "cover": 4.0,
    }
    return [
        split,
        {"cover": 3.0, "leaf_value": left_value},
        {"cover": 1.0, "leaf_value": right_value},
    ]


TREES = [make_stump("dti", 20.0, 0.1, 0.5), make_stump("int_rate", 12.0, 0.1, 0.9)]


def logistic(value):
    return 1 / (1 + exp(-value))


def test_response_matches_hand_computed_values(spark, tmp_path):
    trees_df = create_local_dataframe(
        spark, [(n, "forest", nodes) for n, nodes in enumerate(TREES)], TREE_SCHEMA
    )
    requests_df = make_requests_df(spark, [PAYLOAD, "junk"])
    scored, rejected = sorted(
        scoring.answer_requests(
            requests_df.union(requests_df), trees_df, str(tmp_path)
        ).collect()
    )
    assert scored[2:-1] == (
        "ok",
        0.3,
        70,
        "Medium",
        "Review",
        ["dti", "int_rate"],
        [0.15, -0.1],
    )
    assert rejected[2:] == ("malformed", *[None] * 7)
    expected_response = {
        "default_probability": 0.3,
        "risk_score": 70,
        "risk_tier": "Medium",
        "recommendation": "Review",
        "shap_values": {"dti": 0.15, "int_rate": -0.1},
    }
    assert json.loads(scored.response_json) == expected_response
    assert read_json_lines(tmp_path / "responses") == [
        {"request_id": 0, "response": expected_response}
    ]


@pytest.fixture(scope="module")
def answers(spark, rough_dir):
    return collect_by_key(
        scoring_queries.answer_requests(spark, rough_dir), "request_id"
    )


def test_responses_match_scores_shap_values_and_streaming_output(
    spark, rough_dir, answers
):
    scores = collect_by_key(
        scoring_queries.score_applications(spark, rough_dir), "request_id"
    )
    assert {key: row[:7] for key, row in answers.items()} == scores
    for request_id, shap_pdf in (
        explanation.shap_values(spark, rough_dir).toPandas().groupby("request_id")
    ):
        top_factors = sorted(
            zip(shap_pdf.feature, shap_pdf.contribution),
            key=lambda pair: (-abs(pair[1]), pair[0]),
        )[:5]
        assert answers[request_id].factors == [name for name, _ in top_factors]
        assert answers[request_id].contributions == pytest.approx(
            [value for _, value in top_factors], abs=5.1e-5
        )
    assert (
        collect_by_key(streams.stream_answer_requests(spark, rough_dir), "request_id")
        == answers
    )


def test_prompts_include_application_response_and_policy(spark, rough_dir, answers):
    parsed = collect_by_key(
        scoring_queries.parse_requests(spark, rough_dir), "request_id"
    )
    features = collect_by_key(
        scoring_queries.request_features(spark, rough_dir), "request_id"
    )
    prompts = collect_by_key(
        explanation.narrative_prompts(spark, rough_dir), "request_id"
    )
    assert prompts.keys() == {
        key for key, row in parsed.items() if row.missing_required == []
    }
    for key, row in prompts.items():
        request_fields, inputs = (
            list(parsed[key].asDict().items())[3:],
            features[key].asDict(),
        )
        assert json.loads(row.application_json) == {
            name: value for name, value in request_fields if value is not None
        }
        assert row.factor_values == [
            inputs.get(name, name in inputs["indicators"])
            for name in answers[key].factors
        ]
        assert all(
            part in row.prompt
            for part in (
                row.application_json,
                row.policy_text,
                answers[key].response_json,
            )
        )


def test_serves_all_model_families_and_reports_unscored_reasons(spark, small_dir):
    def make_models_df(models):
        rows = [
            {
                "model_path": path,
                "family": family,
                "piece_name": str(name),
                "nodes": [],
                "weights": [],
            }
            | (
                {"weights": list(component.items())}
                if isinstance(component, dict)
                else {"nodes": component}
            )
            for path, family, components in models
            for name, component in components.items()
        ]
        schema = load_table(spark, small_dir, "run_models").schema.toDDL()
        return make_dataframe(
            spark, (row | {"piece_id": n} for n, row in enumerate(rows)), schema
        )

    runs = [
        ("f", "forest", dict(enumerate(TREES))),
        ("b", "boosted", dict(enumerate(TREES))),
        ("l", "linear", {"output": {"intercept": -4.0, "dti": 0.1, "grade_B": 0.5}}),
        ("n", "neural", {"output": {"h": -2.0}, "h": {"dti": 0.01}}),
        ("s", "stacked", {"output": {"f": 1.0, "l": -3.0}}),
    ]
    single_leaf = {0: [{"cover": 1.0, "leaf_value": 0.05}]}
    model_dfs = [
        make_models_df(runs),
        make_models_df([("f", "forest", single_leaf), ("old", "forest", single_leaf)]),
    ]
    paths = ["f", "b", "l", "n", "s", "old", "lost", None]
    endpoints_df = create_local_dataframe(
        spark,
        [(n, "", 1, 1, path) for n, path in enumerate(paths)],
        promotion.ENDPOINT_SCHEMA,
    )
    requests = [
        *((n, PAYLOAD) for n in range(9)),
        (0, "junk"),
        (7, "junk"),
        *[(0, PAYLOAD)] * 60,
    ]
    rows = (
        dict(zip(("request_id", "endpoint_id", "payload"), (n, *row)))
        for n, row in enumerate(requests)
    )

    components = load_model_components(endpoints_df, model_dfs)
    routed_df = route_requests(
        make_dataframe(spark, rows, REQUEST_SCHEMA),
        with_model_family(endpoints_df, components),
    )
    scored_df = score_routed(
        materialize(routed_df, "routed"), components, explain=True, shard_requests=5
    )
    actual = sorted(scored_df.withColumn("task", spark_partition_id()).collect())

    p_linear = logistic(-0.5)
    expected = [
        0.3,
        logistic(0.6),
        p_linear,
        logistic(-2 * logistic(0.3)),
        logistic(0.3 - 3 * p_linear),
        0.05,
    ]
    assert [row.probability for row in actual] == pytest.approx(
        [*expected, *[None] * 5, *[0.3] * 60]
    )
    assert dict(actual[1].main_factors) == pytest.approx({"dti": 0.3, "int_rate": -0.2})
    assert [row.main_factors for row in actual[2:6]] == [[]] * 4
    assert len({row.task for row in actual[11:]}) > 2
    assert [
        (row.reason, row.payload)
        for row in sorted(get_unscored_requests(routed_df).collect())
    ] == [
        ("model_missing", PAYLOAD),
        ("no_model", PAYLOAD),
        ("unknown_endpoint", PAYLOAD),
        ("malformed", "junk"),
        ("no_model", "junk"),
    ]


def test_active_model_scores_match_reference_implementation(spark, medium_dir):
    models = {}
    for name in ("endpoint_models", "run_models"):
        rows = sorted(
            load_table(spark, medium_dir, name).collect(), key=attrgetter("model_path")
        )
        models |= {
            path: {r.piece_name: r for r in group}
            for path, group in groupby(rows, attrgetter("model_path"))
        }

    def predict_tree(nodes, inputs, index=0):
        if (node := nodes[index]).left_child is None:
            return node.leaf_value
        return predict_tree(
            nodes,
            inputs,
            (
                node.left_child
                if inputs[node.split_feature] <= node.threshold
                else node.right_child
            ),
        )

    def evaluate(name, inputs, units):
        if name in units:
            return logistic(
                sum(
                    weight * evaluate(source, inputs, units)
                    for source, weight in units[name].weights
                )
            )
        if name not in models:
            return inputs[name]
        components = list(models[name].values())
        if not components[0].nodes:
            return evaluate("output", inputs, models[name])
        total = sum(predict_tree(component.nodes, inputs) for component in components)
        return (
            total / len(components)
            if components[0].family == "forest"
            else logistic(total)
        )

    features = collect_by_key(
        scoring_queries.request_features(spark, medium_dir), "request_id"
    )
    scores = (
        scoring_queries.score_with_active_model(spark, medium_dir)
        .where("score_status = 'scored'")
        .collect()
    )
    for row in scores:
        feature_row = features[row.request_id]
        inputs = defaultdict(
            int,
            feature_row.asDict()
            | dict.fromkeys(["intercept", *feature_row.indicators], 1),
        )
        assert row.default_probability == pytest.approx(
            evaluate(row.model_path, inputs, {}), abs=5.1e-5
        )
    assert len({row.family for row in scores}) >= 4


def test_batch_scores_match_rerun_and_streaming_output(spark, rough_dir, tmp_path):
    table_names = (
        "score_requests",
        "model_runs",
        "endpoints",
        "run_models",
        "endpoint_models",
    )
    tables = [load_table(spark, rough_dir, name) for name in table_names]
    first, second = (
        collect_by_key(serving.promote_and_score(*tables, str(tmp_path)), "request_id")
        for _ in range(2)
    )
    responses = collect_by_key(
        streams.stream_serve_endpoints(spark, rough_dir), "request_id"
    )
    assert first == second == {key: row[:10] for key, row in responses.items()}
    for row in responses.values():
        if row.score_status != "scored":
            assert row[6:] == (None,) * 7
            continue
        assert json.loads(row.response_json)["shap_values"] == dict(
            zip(row.factors, row.contributions)
        )
        assert row.family in ("forest", "boosted") or row.factors == []
