"""Tests for landing, validation, sampling and table refresh, using synthetic exports with injected defects."""

import csv
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from riskframe.loans import KNOWN_COLUMNS, RESOLVED_STATUSES
from riskframe.operators.exports import parse_exports
from riskframe.plans import ingestion
from riskframe.queries.ingestion import sample_training_extract
from riskframe.runtime import create_local_dataframe
from riskframe.sources.csv_files import read_csv
from riskframe.sources.export_files import read_export_files
from riskframe.sources.tables import load_table
from riskframe.sources.versioned import VersionedTable
from tests.support import NAN, read_json_lines, get_physical_plan, collect_by_key

HEADER = "id,loan_status,loan_amnt,int_rate,annual_inc,dti"
LINES_SCHEMA = "file_name string, line_no bigint, line_text string"


def test_line_numbers_are_consecutive_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 700)
    files = {
        "big +1%.csv": ["x" * (n % 17) for n in range(900)],
        "small.csv": ["a", "", "b"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    actual = {
        (name, n): line
        for name, n, line in read_export_files(spark, str(tmp_path)).collect()
    }
    assert actual == {
        (name, n): line
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    }


def test_exports_are_landed_rejected_or_quarantined(spark, tmp_path):
    source = tmp_path / "source"
    output = tmp_path / "output"
    source.mkdir()
    valid = ['1,Default,5,"1,5%",9,2', "2,Default", "2,Default", "Total: 3"]
    (source / "a.csv").write_text(
        "\n".join(["banner", HEADER, *valid[:2], "", '3,"cut', "," * 6, *valid[2:]])
    )
    (source / "b.csv").write_text("banner\nid,dti\n1,2\n")
    (source / "c.csv").write_text(f"banner\n{HEADER}\n")

    for _ in range(2):
        summary = ingestion.ingest_exports(
            spark, str(source), str(output), lines_per_part=4
        )

    summary_by_file = collect_by_key(summary, "file_name")
    assert [
        (row.n_rows, row.n_bad, row.landed)
        for _, row in sorted(summary_by_file.items())
    ] == [
        (4, 2, True),
        (1, 0, False),
        (0, 0, True),
    ]
    assert summary_by_file["b.csv"].missing_required == [
        "loan_status",
        "loan_amnt",
        "int_rate",
        "annual_inc",
    ]
    landed = {
        partition_dir.name: [
            part.read_text().splitlines()
            for part in sorted(partition_dir.glob("*/part-*"))
        ]
        for partition_dir in (output / "landed").glob("file_name=*")
    }
    assert landed == {
        "file_name=a.csv": [[HEADER, *valid[:2]], [HEADER, *valid[2:]]],
        "file_name=c.csv": [[HEADER]],
    }
    quarantine_df = spark.read.parquet(str(output / "quarantine")).select(
        "file_name", "line_no", "reason"
    )
    assert sorted(quarantine_df.collect()) == [
        ("a.csv", 6, "unbalanced_quotes"),
        ("a.csv", 7, "too_many_fields"),
        ("b.csv", 3, "file_lacks_required_columns"),
    ]


def test_multipart_export_is_read_by_multiple_tasks(spark, tmp_path):
    (tmp_path / "big.csv").mkdir()
    for part in range(12):
        (tmp_path / "big.csv" / f"part-{part}").write_text(
            f"{2 * part + 1}\n{2 * part + 2}\n"
        )
    lines = (
        read_export_files(spark, str(tmp_path))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(line[:3] for line in lines) == [
        ("big.csv", n, str(n)) for n in range(1, 25)
    ]
    assert len({line.task for line in lines}) > 1


def test_reports_empty_and_hidden_exports_and_supports_header_on_first_line(
    spark, tmp_path
):
    source = tmp_path / "source"
    output = tmp_path / "output"
    source.mkdir()
    for name, text in {
        "a.csv": f"{HEADER}\n1,Default\n",
        "_b.csv": HEADER,
        "empty +1%.csv": "",
    }.items():
        (source / name).write_text(text)
    summary = ingestion.ingest_exports(spark, str(source), str(output), header_line=1)
    actual = sorted(
        summary.select("file_name", "n_rows", "n_columns", "landed").collect()
    )
    assert actual == [("a.csv", 1, 6, True), ("empty +1%.csv", 0, 0, False)]
    assert read_json_lines(output / "skipped") == [{"file_name": "_b.csv"}]


def test_ingest_csv_preserves_values_and_per_file_headers(spark, tmp_path):
    source = tmp_path / "source"
    output = tmp_path / "output"
    (source / "parts").mkdir(parents=True)
    columns = HEADER.split(",")
    files = {
        "wide": [[*columns, "note"], [*"123456", ' a,"b"\n\\ é'], [*"123456", ""]],
        "parts/1": [columns[::-1], list("654321")],
        "parts/2": [columns, list("123456")],
        "lacking": [["id", "dti"], ["1", "2\n", "surplus"]],
        "empty": [],
    }
    for name, rows in files.items():
        with open(source / name, "w", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows(rows)

    for _ in range(2):
        summary = ingestion.ingest_csv(spark, str(source), str(output))

    assert sorted(summary.collect()) == [
        ("empty", 0, 0, 0, 0, columns[1:], False),
        ("lacking", 1, 1, 1, 2, columns[1:5], False),
        ("parts", 2, 0, 0, 6, [], True),
        ("wide", 2, 1, 0, 7, [], True),
    ]
    landed = [
        list(csv.reader(part.read_text().splitlines(True)))
        for part in sorted(output.glob("landed/*/*/part-*"))
    ]
    assert landed == [files["parts/1"], files["parts/2"], files["wide"]]
    assert {entry["delivery"] for entry in read_json_lines(output / "refused")} == {
        "empty",
        "lacking",
    }


def test_extract_is_stratified_by_status_and_independent_of_row_order(
    spark, medium_dir, tmp_path
):
    lines = load_table(spark, medium_dir, "export_lines")
    parsed = parse_exports(lines).collect()
    status_counts = Counter(
        row.loan_status for row in parsed if row.loan_status in RESOLVED_STATUSES
    )

    sample = ingestion.extract_training_sample(lines, str(tmp_path), size=200).collect()
    repartitioned_sample = ingestion.extract_training_sample(
        lines.repartition(5), str(tmp_path), size=200
    ).collect()

    assert set(sample) == set(repartitioned_sample) <= set(parsed)
    assert 198 <= len(set(sample)) == len(sample) <= 200
    for status, count in Counter(row.loan_status for row in sample).items():
        assert abs(count - 200 * status_counts[status] / status_counts.total()) <= 1
    [report] = read_json_lines(tmp_path / "report")
    n_defaults = sum(row.loan_status != "Fully Paid" for row in sample)
    assert list(report.values()) == [
        len(parsed),
        status_counts.total(),
        len(sample),
        n_defaults / len(sample),
    ]
    extract_df = read_csv(spark, str(tmp_path / "extract.csv"))
    assert (extract_df.columns, extract_df.count()) == (
        list(KNOWN_COLUMNS),
        len(sample),
    )


def test_extract_of_small_input_contains_all_resolved_records(spark, rough_dir):
    extract_df = sample_training_extract(spark, rough_dir)
    parsed_df = parse_exports(load_table(spark, rough_dir, "export_lines"))
    resolved_df = parsed_df.where(col("loan_status").isin(*RESOLVED_STATUSES)).select(
        extract_df.columns
    )
    assert Counter(extract_df.collect()) == Counter(resolved_df.collect())


def test_only_missing_columns_fail_validation(spark, tmp_path):
    rows = [(1.004, "x"), (2.0, "x"), (NAN, None), (None, None), (None, None)]
    ingestion.validate(
        create_local_dataframe(spark, rows, "dti double, loan_status string"),
        str(tmp_path),
    )
    [report] = read_json_lines(tmp_path / "validation")
    assert report["validation_passed"] is False
    assert report["issues"] == [
        "Missing required columns: loan_amnt, int_rate, annual_inc",
        "2 rows are duplicates",
    ]
    assert report["missing_values"]["dti"] == {"count": 3, "percentage": 60.0}
    assert report["data_types"] == {"dti": "double", "loan_status": "string"}
    assert report["numeric_summary"] == {
        "dti": {"mean": 1.5, "median": 1.5, "minimum": 1.0, "maximum": 2.0, "std": 0.7}
    }


def test_upsert_does_not_broadcast_or_explode_updates(spark):
    loans = create_local_dataframe(
        spark,
        [(1, 1.0), (1, 2.0), (2, 3.0), (2, 3.0), (None, 4.0)],
        "id bigint, dti double",
    )
    updates = create_local_dataframe(
        spark,
        [(1, 8.0, "a.csv"), (3, 9.0, "a.csv")],
        "id bigint, dti double, source_file string",
    )
    merged_df = ingestion._upsert_loans(loans, updates)
    assert Counter(map(tuple, merged_df.collect())) == {
        (1, 8.0, "updated", "a.csv"): 1,
        (3, 9.0, "inserted", "a.csv"): 1,
        (2, 3.0, "kept", None): 2,
        (None, 4.0, "kept", None): 1,
    }
    assert "Broadcast" not in get_physical_plan(
        merged_df
    ) and "Generate" not in get_physical_plan(merged_df)


def test_loan_book_refresh_is_idempotent(spark, tmp_path):
    rows = [(1, 1.0, "A"), (1, 2.0, "B"), (2, 3.0, "C")]
    loans = create_local_dataframe(spark, rows, "id bigint, dti double, grade string")
    raw_lines = [
        "banner",
        HEADER,
        "1,Default,1,1,1,7",
        "1,Default,1,1,1,8",
        "3,Default,1,1,1,9",
        "2,Default",
    ]
    lines = create_local_dataframe(
        spark, [("a.csv", n, text) for n, text in enumerate(raw_lines, 1)], LINES_SCHEMA
    )
    book_path = str(tmp_path / "book")
    for n_inserted, n_updated in ((1, 1), (0, 2)):
        ingestion.refresh_loan_book(
            lines, book_path, str(tmp_path), initial_loans=loans
        )
        book_df = ingestion.read_loan_book(spark, book_path)
        assert sorted(book_df.collect()) == [
            (1, 8.0, None),
            (2, 3.0, "C"),
            (3, 9.0, None),
        ]
        [report] = read_json_lines(tmp_path / "report")
        assert report == {"n_inserted": n_inserted, "n_updated": n_updated, "n_kept": 1}
        assert VersionedTable(spark, book_path).version() == 1
    ingestion.refresh_loan_book(lines.where("line_no <= 3"), book_path, str(tmp_path))
    assert sorted(ingestion.read_loan_book(spark, book_path).collect()) == [
        (1, 7.0, None),
        (2, 3.0, "C"),
        (3, 9.0, None),
    ]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    failing_column = (
        when(col("id") < 90, col("id")).otherwise(raise_error("stopped")).alias("id")
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(spark.range(100, numPartitions=4).select(failing_column))
    assert table.read().count() == 3
    table.upsert(spark.range(2, 5), "id")
    assert (table.version(), sorted(row.id for row in table.read().collect())) == (
        2,
        [0, 1, 2, 3, 4],
    )


def test_repeated_upserts_write_only_deltas_and_limit_retained_versions(
    spark, tmp_path
):
    VersionedTable(spark, str(tmp_path)).replace(
        spark.range(100).withColumn("step", lit(0))
    )
    table = VersionedTable(spark, str(tmp_path), max_changes=2)
    for step in range(1, 13):
        table.upsert(spark.range(step, step + 2).withColumn("step", lit(step)), "id")
    assert dict(table.read().collect()) == {
        n: min(n, 12) if n < 14 else 0 for n in range(100)
    }
    version_dirs = sorted(tmp_path.glob("version-*"))
    assert len(version_dirs) <= 7 and version_dirs[0].name == "version-00000001"
    assert spark.read.parquet(str(version_dirs[-1])).count() == 2
