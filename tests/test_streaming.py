"""Test that streaming matches batch despite late data, duplicates, small micro-batches and mid-batch failures."""

import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, when

from riskframe.operators.cleaning import clean_loans
from riskframe.plans.monitoring import freeze_bins
from riskframe.queries import promotion_sql, streams_sql
from riskframe.runtime import ensure_checkpoint_dir
from riskframe.sources.tables import load_table
from riskframe.sources.traffic import REQUEST_SCHEMA
from riskframe.streaming import ingestion, monitoring, scoring, sinks
from riskframe.streaming.deliveries import deduplicate_within_arrow_batch
from riskframe.streaming.sinks import StreamConfig
from tests.support import assert_matches_sql, stop, make_dataframe

ONE_FILE_PER_BATCH = StreamConfig(files_per_batch=1)


@pytest.fixture
def deliver(rough_dir, tmp_path, monkeypatch):
    """Return a runner that fails a job on a table's first file, after the batch is written but before it commits.

    The runner then adds the remaining files and a duplicate of the first, restarts the job and returns its result.
    """

    def fail_before_commit(stream, mode, write_batch, output, pace):
        sinks.run_stream(
            stream, mode, lambda *args: stop(write_batch(*args)), output, pace
        )

    def run_with_restart(module, table_name, job):
        source = tmp_path / "source"
        output = str(tmp_path / "output")
        source.mkdir()
        first_file, *remaining_files = sorted(
            Path(rough_dir, f"{table_name}.parquet").iterdir()
        )
        shutil.copy(first_file, source)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            patch.setattr(module, "run_stream", fail_before_commit)
            job(str(source), output)
        for index, file in enumerate([*remaining_files, first_file]):
            shutil.copy(file, source / f"later-{index}.parquet")
        return job(str(source), output)

    return run_with_restart


def test_each_request_is_scored_exactly_once(spark, rough_dir, deliver, tmp_path):
    trees_df = load_table(spark, rough_dir, "model_trees")
    scores_df = deliver(
        scoring,
        "score_requests",
        lambda source, output: scoring.score_stream(
            source, trees_df, output, pace=StreamConfig(files_per_batch=2)
        ),
    )
    assert_matches_sql(scores_df, streams_sql.DATED_REQUEST_SCORES, rough_dir)
    quarantine_df = spark.read.parquet(str(tmp_path / "output" / "quarantine" / "*"))
    assert quarantine_df.count() == scores_df.where("request_status != 'ok'").count()


@pytest.mark.parametrize("pace", [StreamConfig(), ONE_FILE_PER_BATCH])
def test_very_late_request_is_scored_exactly_once(spark, small_dir, tmp_path, pace):
    source = str(tmp_path / "source")
    trees_df = load_table(spark, small_dir, "model_trees")
    for years in ((2019, 2018), (1999, 1999, 2019)):
        rows = (
            {"request_id": year, "logged_at": datetime(year, 1, 1, tzinfo=UTC)}
            for year in years
        )
        make_dataframe(spark, rows, REQUEST_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(source)
        scores_df = scoring.score_stream(
            source, trees_df, str(tmp_path / "output"), pace=pace
        )
    assert sorted(row.request_id for row in scores_df.collect()) == [1999, 2018, 2019]


def test_daily_feature_drift_counts_late_rows_once(spark, rough_dir, deliver, tmp_path):
    baseline_path = str(tmp_path / "frozen")
    freeze_bins(clean_loans(load_table(spark, rough_dir, "loans")), baseline_path)
    report_df = deliver(
        monitoring,
        "predictions",
        lambda source, output: monitoring.watch_feature_drift(
            spark, source, baseline_path, output
        ),
    )
    assert_matches_sql(report_df, streams_sql.DAILY_FEATURE_DRIFT, rough_dir)


@pytest.mark.parametrize(
    ("job", "table", "pace", "statement"),
    [
        (
            monitoring.watch_prediction_drift,
            "predictions",
            ONE_FILE_PER_BATCH,
            streams_sql.DAILY_PREDICTION_DRIFT,
        ),
        (
            monitoring.watch_null_rates,
            "predictions",
            StreamConfig(),
            streams_sql.DAILY_NULL_RATES,
        ),
        (
            monitoring.watch_model_gate,
            "model_runs",
            ONE_FILE_PER_BATCH,
            promotion_sql.BEST_MODELS,
        ),
    ],
    ids=["prediction_drift", "null_rates", "model_gate"],
)
def test_final_streaming_report_matches_batch_result(
    spark, rough_dir, deliver, job, table, pace, statement
):
    report_df = deliver(
        monitoring, table, lambda source, output: job(spark, source, output, pace=pace)
    )
    assert_matches_sql(report_df, statement, rough_dir)


def test_hot_key_is_deduplicated_locally_before_shuffle(spark):
    skewed_id = when(col("id") % 3 > 0, col("id")).otherwise(0)
    rows = deduplicate_within_arrow_batch(
        spark.range(3000, numPartitions=4).select(skewed_id.alias("id")), "id"
    ).collect()
    assert sorted(row.id for row in rows) == [0] * 4 + [n for n in range(3000) if n % 3]


def test_each_export_is_ingested_once_using_its_own_header(spark, tmp_path):
    # These exports are synthetic, including the truncated record.
    source = tmp_path / "source"
    output = tmp_path / "output"
    source.mkdir()

    def ingest_and_get_totals():
        ingested_df = ingestion.land_export_stream(spark, str(source), str(output))
        return sorted(ingestion.compute_control_totals(ingested_df).collect())

    assert ingest_and_get_totals() == []
    header = "loan_status,loan_amnt,int_rate,annual_inc,dti"
    (source / "a.csv").write_text(f'x\n{header}\nDefault,5\n"cut\nTotal\n')
    assert ingest_and_get_totals() == [("a.csv", 2, 1, 5.0)]
    (source / "b.csv").write_text(
        "x\ndti,annual_inc,int_rate,loan_amnt,loan_status\n1,1,1,7,Late\n"
    )
    (source / "c.csv").write_text("x\nloan_amnt\n9\n")
    assert ingest_and_get_totals() == [("a.csv", 2, 1, 5.0), ("b.csv", 1, 0, 7.0)]
    quarantine_df = spark.read.parquet(str(output / "quarantine" / "*"))
    assert {row.line_text for row in quarantine_df.collect()} == {'"cut', "9"}
    assert [
        row.file_name
        for row in spark.read.parquet(str(output / "refused" / "*")).collect()
    ] == ["c.csv"]


def test_multipart_export_is_fully_ingested_without_leaking_temp_tables(
    spark, tmp_path
):
    # These exports are synthetic.
    source = tmp_path / "source"
    output = tmp_path / "output"
    checkpoint_dir = ensure_checkpoint_dir(spark)
    (source / "big [1]").mkdir(parents=True)
    (source / "big [1]" / "1").write_text(
        "loan_status,loan_amnt,int_rate,annual_inc,dti\nDefault,5\n"
    )
    (source / "big [1]" / "2").write_text("Late,6\n")
    (source / "empty.csv").touch()
    (source / "_hidden.csv").write_text("x")
    paths_before = set(Path(checkpoint_dir.removeprefix("file:")).iterdir())

    ingested_df = ingestion.land_export_stream(
        spark, str(source), str(output), header_line=1, pace=ONE_FILE_PER_BATCH
    )

    assert ingestion.compute_control_totals(ingested_df).collect() == [
        ("big [1]", 2, 1, 11.0)
    ]
    assert dict(spark.read.json(str(output / "unread")).collect()) == {
        "empty.csv": "empty",
        "_hidden.csv": "hidden",
    }
    assert set(Path(checkpoint_dir.removeprefix("file:")).iterdir()) <= paths_before
