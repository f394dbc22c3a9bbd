"""Tests that invoke the CLI as a scheduler would, using synthetic input files."""

import json

import pytest

from riskframe.cli import JOBS, build_parser, main
from riskframe.sources.csv_files import write_csv
from riskframe.sources.run_history import read_runs
from riskframe.sources.tables import load_table, table_path


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([job, "--help"])
    assert exc_info.value.code == 0
    assert f"riskframe {job}" in capsys.readouterr().out


def test_end_to_end_from_loan_csv_to_explanations(spark, small_dir, tmp_path):
    def run_job(job, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert main([job, *flags]) == 0

    write_csv(load_table(spark, small_dir, "loans"), str(tmp_path / "loans.csv"))
    request_data = {"loan_amnt": 30000, "int_rate": 27, "annual_inc": 20000, "dti": 50}
    requests_path = tmp_path / "requests.jsonl"
    payload = json.dumps({"data": request_data})
    requests_path.write_text(
        json.dumps({"request_id": 1, "endpoint_id": 1, "payload": payload})
    )
    (tmp_path / "manual.txt").write_text("FILE: general.txt\nLend with care.\n")

    run_job(
        "preprocess", loans=tmp_path / "loans.csv", output=tmp_path, as_of="2019-01-01"
    )
    run_job(
        "train-forest",
        clean=tmp_path / "clean",
        output=tmp_path,
        forest_n_trees=4,
        experiment_id=7,
    )
    [logged_run] = read_runs(spark, str(tmp_path / "runs")).collect()
    assert (logged_run.experiment_id, dict(logged_run.params)["n_trees"]) == (7, "4")
    run_job(
        "score-trained",
        requests=requests_path,
        model=logged_run.model_path,
        output=tmp_path,
    )
    run_job("publish-trees", model=logged_run.model_path, output=tmp_path / "trees")
    run_job(
        "explain",
        requests=requests_path,
        model_trees=tmp_path / "trees",
        keywords=table_path(small_dir, "policy_keywords"),
        policies=tmp_path / "manual.txt",
        output=tmp_path,
    )
    score, brief = (
        spark.read.parquet(str(tmp_path / name)).first()
        for name in ("scores", "briefs")
    )
    assert brief.default_probability == score.default_probability
    assert "The loan is too large on top of the existing debt." in brief.brief


@pytest.mark.usefixtures("spark")
def test_hold_returns_nonzero_exit_code(small_dir, tmp_path, capsys):
    output_dir = str(tmp_path)
    assert (
        main(
            [
                "evaluate",
                "--runs",
                table_path(small_dir, "model_runs"),
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert main(["hold", "--evaluated", output_dir, "--output", output_dir]) == 1
    assert "Held the best model" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_retrain_returns_nonzero_exit_code_when_best_model_is_held(
    small_dir, tmp_path, capsys
):
    flags = [
        "--forest-n-trees=1",
        "--boosted-n-trees=1",
        "--search-max-models=1",
        "--threshold=0.99",
    ]
    assert (
        main(
            [
                "retrain",
                "--loans",
                table_path(small_dir, "loans"),
                "--output",
                str(tmp_path),
                *flags,
            ]
        )
        == 1
    )
    assert "Held the best model" in capsys.readouterr().err
