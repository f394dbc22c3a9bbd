"""Queries for ingesting, validating and merging raw loan data."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import exports
from riskframe.plans import ingestion
from riskframe.runtime import scratch_folder
from riskframe.sources.csv_files import read_csv, write_csv
from riskframe.sources.tables import load_table


def parse_loan_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exports with differing schemas into one typed table of the known loan columns."""
    return exports.parse_exports(load_table(spark, data_dir, "export_lines"))


def export_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each export and report any known columns it is missing."""
    return exports.infer_column_types(load_table(spark, data_dir, "export_lines"))


def sample_training_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 50,000 resolved loans from the exports, stratified by status."""
    lines = load_table(spark, data_dir, "export_lines")
    sample_df = ingestion.extract_training_sample(
        lines, scratch_folder(spark, "extract")
    )
    return sample_df.select(
        "file_name",
        "line_no",
        "id",
        "loan_status",
        "loan_amnt",
        "int_rate",
        "annual_inc",
        "dti",
    )


def ingest_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the loan table as CSV, validate it and return per-column data quality metrics."""
    view_name = f"loans_{uuid.uuid4().hex}"
    load_table(spark, data_dir, "loans").createTempView(view_name)
    try:
        profile = ingestion.land_and_validate(
            spark, view_name, scratch_folder(spark, "landing")
        )
    finally:
        spark.catalog.dropTempView(view_name)
    return profile.drop("data_type")


def loans_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loan table to CSV and read it back with the same schema."""
    loans = load_table(spark, data_dir, "loans")
    csv_path = scratch_folder(spark, "csv")
    write_csv(loans, csv_path)
    return read_csv(spark, csv_path, loans.schema)


def monthly_refresh_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports into the loan table and return each row with its change type."""
    merged_df = ingestion.refresh_loan_book(
        load_table(spark, data_dir, "export_lines"),
        book=scratch_folder(spark, "book"),
        output=scratch_folder(spark, "refresh"),
        initial_loans=load_table(spark, data_dir, "loans"),
    )
    output_cols = ["loan_status", "loan_amnt", "int_rate", "annual_inc", "mort_acc"]
    return merged_df.select("id", "change_type", "source_file", *output_cols)
