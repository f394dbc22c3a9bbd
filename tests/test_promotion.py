"""Tests for the quality gate, model promotion and monthly retraining, including interrupted runs."""

from datetime import UTC, datetime

import pytest
from riskframe.operators import registry
from riskframe.operators.validation import MissingColumnsError
from riskframe.plans import promotion, retraining
from riskframe.plans.serving import score_with_active
from riskframe.runtime import create_local_dataframe
from riskframe.sources import versioned
from riskframe.sources.run_history import RUN_SCHEMA
from riskframe.sources.tables import load_table
from tests.support import (
    NAN,
    Stop,
    read_json_lines,
    collect_by_key,
    stop,
    make_dataframe,
)


@pytest.fixture
def runs(spark):
    columns = ("experiment_id", "run_id", "framework", "start_time", "auc", "f1")
    data = [
        (1, "tie-automl", "automl", 1, 0.80004, 0.6),
        (1, "tie-boosted", "boosted", 1, 0.79996, 0.5),
        (2, "old", "forest", 1, 0.9, 0.5),
        (2, "new-without-auc", "forest", 2, NAN, 0.5),
        (3, "b", "forest", 1, 0.9, 0.5),
        (3, "a", "forest", 1, 0.79994, NAN),
    ]
    rows = [dict(zip(columns, row)) for row in data]
    for row in rows:
        start_time = datetime(2019, 1, row["start_time"], tzinfo=UTC)
        row |= {
            "run_status": "FINISHED",
            "model_path": f"models/{row['run_id']}",
            "start_time": start_time,
        }
    return make_dataframe(spark, rows, RUN_SCHEMA)


@pytest.fixture
def endpoints(spark):
    rows = [
        (10, "new", 1, 0, None),
        (11, "serving", 1, 4, "older"),
        (12, "held", 3, 2, "kept"),
        (13, "unfed", None, 0, None),
    ]
    return create_local_dataframe(spark, rows, promotion.ENDPOINT_SCHEMA)


def test_quality_gate_uses_rounded_auc_of_latest_runs(runs):
    winners = collect_by_key(
        registry.flatten_winners(registry.evaluate_runs(runs)), "experiment_id"
    )
    assert {key: (row.run_id, row.gate_passed) for key, row in winners.items()} == {
        1: ("tie-boosted", True),
        2: (None, False),
        3: ("a", False),
    }
    winners_by_f1 = collect_by_key(
        registry.flatten_winners(registry.evaluate_runs(runs, rank_by="f1")),
        "experiment_id",
    )
    assert winners_by_f1[1].run_id == "tie-automl"


def test_evaluate_raises_on_unknown_experiment(runs, tmp_path):
    with pytest.raises(ValueError, match="experiment 9"):
        promotion.evaluate(runs, str(tmp_path), experiment_id=9)


def test_promotion_requires_prior_evaluation(spark, endpoints, tmp_path):
    with pytest.raises(FileNotFoundError):
        promotion.promote(spark, str(tmp_path), str(tmp_path), endpoints)


def test_promotion_is_idempotent_after_dry_run_and_interruption(
    spark, runs, endpoints, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    active_models = promotion.active_models(spark, output_dir)
    promotion.evaluate(runs, output_dir)
    assert read_json_lines(tmp_path / "without_candidate") == [{"experiment_id": 2}]

    promotion.promote(spark, output_dir, output_dir, endpoints, dry_run=True)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(versioned, "mark_finished", stop)
        promotion.promote(spark, output_dir, output_dir)
    assert sorted(active_models.read().collect()) == endpoints.collect()

    promotion.promote(spark, output_dir, output_dir)
    rerun = collect_by_key(
        promotion.promote(spark, output_dir, output_dir), "endpoint_id"
    )
    outcomes = [row.outcome for _, row in sorted(rerun.items())]
    assert outcomes == ["unchanged", "unchanged", "held", "no_candidate"]
    assert [row.model_version for row in sorted(active_models.read().collect())] == [
        1,
        5,
        2,
        0,
    ]
    log_df = promotion.read_promotion_log(spark, output_dir).select(
        "endpoint_id", "status"
    )
    assert sorted(log_df.collect()) == [
        (10, "dry_run"),
        (10, "promoted"),
        (11, "dry_run"),
        (11, "promoted"),
    ]


def test_hold_writes_alert_and_raises_on_gate_failure(spark, runs, tmp_path):
    output_dir = str(tmp_path)
    promotion.evaluate(runs, output_dir, experiment_id=1)
    promotion.hold(spark, output_dir, output_dir)
    promotion.evaluate(runs, output_dir)
    with pytest.raises(promotion.PromotionGateError):
        promotion.hold(spark, output_dir, output_dir)
    [alert] = read_json_lines(tmp_path / "hold_alerts")
    assert (alert["experiment_id"], alert["status"], alert["winner"]["auc"]) == (
        3,
        "held",
        0.7999,
    )
    assert alert["alert_time"].endswith("Z")


def test_retraining_raises_on_missing_required_column(spark, small_dir, tmp_path):
    with pytest.raises(MissingColumnsError, match="dti"):
        retraining.retrain(
            load_table(spark, small_dir, "loans").drop("dti"), str(tmp_path)
        )
