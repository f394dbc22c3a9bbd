"""Ingestion jobs that land, validate, sample and refresh loan data."""

from collections.abc import Sequence
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from riskframe.functions.columns import nested_literal
from riskframe.functions.features import is_resolved
from riskframe.loans import DEFAULT_STATUSES, KNOWN_COLUMNS, REQUIRED_COLUMNS
from riskframe.operators import exports as parsing
from riskframe.operators.joins import join_lookup
from riskframe.operators.sampling import (
    DEFAULT_SEED,
    DRAW,
    StratumSizes,
    select_stratified,
    seeded_hash,
    allocate_proportional_quotas,
)
from riskframe.operators.validation import (
    find_missing_columns,
    build_quality_profile,
    build_validation_report,
)
from riskframe.runtime import (
    cached,
    materialize,
    run_concurrently,
    create_local_dataframe,
)
from riskframe.sources.csv_files import (
    format_csv_record,
    read_csv,
    read_fields,
    write_csv,
)
from riskframe.sources.export_files import (
    read_first_lines,
    list_hidden_deliveries,
    list_deliveries,
    delivery_path_columns,
    read_export_files,
)
from riskframe.sources.tables import publish_report, write_report, write_table
from riskframe.sources.versioned import VersionedTable

_CHANGE_COLUMNS = ("change_type", "source_file")

# Landed files are split into parts spanning this many lines, so that large files are written in parallel.
LINES_PER_PART = 500_000


def ingest_exports(
    spark: SparkSession,
    source: str,
    output: str,
    header_line: int = parsing.HEADER_LINE,
    lines_per_part: int = LINES_PER_PART,
) -> DataFrame:
    """Ingest the CSV exports in a directory and return a summary of each.

    An export is a file or a directory of consecutive parts. Exports that are empty or missing a required
    column are rejected without failing the job. Under ``output``, ``landed`` has one directory per accepted
    export with its valid records, unchanged, in parts that each start with the header; ``quarantine`` has all
    other records; ``summary`` and ``skipped`` are JSON reports, the latter listing names Spark treats as hidden.
    A rerun overwrites all four.
    """
    lines = read_export_files(spark, source)
    records = parsing.split_records(lines, header_line=header_line)
    # Add a placeholder line 0 per export so that empty exports also get a row.
    placeholders = list_deliveries(spark, source).select("file_name", lit(0), lit(""))
    with cached(
        parsing.file_headers(lines.union(placeholders), header_line)
    ) as headers:
        _, rejected, _ = run_concurrently(
            spark,
            [
                lambda: _write_export_copies(
                    records,
                    headers,
                    join(output, "landed"),
                    header_line,
                    lines_per_part,
                ),
                lambda: write_table(
                    parsing.rejected_records(records), join(output, "quarantine")
                ),
                lambda: write_report(
                    list_hidden_deliveries(spark, source), join(output, "skipped")
                ),
            ],
        )
        return publish_report(
            parsing.file_summaries(headers, rejected), join(output, "summary")
        )


def _write_lines(
    lines: DataFrame, partition_by: Sequence[str], order: str, path: str
) -> None:
    ordered = lines.sortWithinPartitions(*partition_by, order).drop(order)
    ordered.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(*partition_by).text(path)


def _write_export_copies(
    records: DataFrame,
    headers: DataFrame,
    path: str,
    header_line: int,
    lines_per_part: int,
) -> None:
    def get_part_index(line_no_column: str) -> Column:
        return floor(
            greatest(col(line_no_column) - header_line - 1, lit(0)) / lines_per_part
        )

    data_rows = (
        parsing.filter_valid_records(records)
        .where("is_accepted")
        .select(
            "file_name", get_part_index("line_no").alias("part"), "line_no", "line_text"
        )
    )
    header_rows = headers.where(F.size("missing_required") == 0).select(
        "file_name",
        explode(sequence(lit(0), get_part_index("last_line_no"))),
        lit(header_line),
        "header_text",
    )
    _write_lines(
        data_rows.union(header_rows).repartition("file_name", "part"),
        ["file_name", "part"],
        "line_no",
        path,
    )


def ingest_csv(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Ingest standard CSV deliveries, which start with a header and may contain multiline records.

    A delivery is a file or a directory of files that each have a header; each file is read by a single task.
    Deliveries that are empty or missing a required column are rejected without failing the job. Under
    ``output``, ``landed`` has one directory of CSV files with headers per accepted delivery, and ``summary``,
    ``refused`` and ``skipped`` are JSON reports. Fields beyond the header's width are dropped, and
    ``n_overlong`` counts the affected records. A rerun overwrites all outputs.
    """
    part_keys = ["file_name", "part"]
    names = parsing.parse_header_names(col("line_text"))
    headers = read_first_lines(spark, source).withColumn("column_names", names)
    missing = parsing.missing_header_columns(REQUIRED_COLUMNS)
    headers = materialize(
        headers.select(
            *part_keys, F.size(names).alias("width"), missing.alias("lacking")
        ),
        "headers",
    )
    required = nested_literal(REQUIRED_COLUMNS, "array<string>")
    header_checks = headers.groupBy("file_name").agg(
        F.max("width").alias("n_columns"),
        F.count("*").alias("n_headers"),
        array_intersect(required, flatten(collect_set("lacking"))).alias(
            "missing_required"
        ),
    )
    is_accepted = F.size("missing_required") == 0
    part_metadata = headers.join(header_checks, "file_name").select(
        *part_keys, "width", is_accepted.alias("landed")
    )

    max_width = headers.agg(F.max("width")).first()[0] or 0
    fields = read_fields(spark, source, max_width + 1).select(
        *delivery_path_columns(spark, source), "fields"
    )
    records = join_lookup(
        fields.withColumn("place", monotonically_increasing_id()),
        part_metadata,
        part_keys,
        "part",
    )
    csv_text = format_csv_record(F.slice("fields", 1, col("width"))).alias("text")
    _write_lines(
        records.where("landed").select(*part_keys, "place", csv_text),
        part_keys,
        "place",
        join(output, "landed"),
    )

    counts = records.groupBy("file_name").agg(
        F.count("*").alias("n_records"),
        count_if(array_join("fields", "").contains("\n")).alias("n_multiline"),
        count_if(get("fields", "width").isNotNull()).alias("n_overlong"),
    )
    summary = (
        list_deliveries(spark, source)
        .join(header_checks, "file_name", "left")
        .join(counts, "file_name", "left")
        .fillna(0)
        .withColumn("missing_required", coalesce("missing_required", required))
        .select(
            col("file_name").alias("delivery"),
            greatest(col("n_records") - col("n_headers"), lit(0)).alias("n_rows"),
            "n_multiline",
            "n_overlong",
            "n_columns",
            "missing_required",
            is_accepted.alias("landed"),
        )
    )
    summary = publish_report(summary, join(output, "summary"))
    write_report(summary.where("NOT landed"), join(output, "refused"))
    write_report(list_hidden_deliveries(spark, source), join(output, "skipped"))
    return summary


def extract_training_sample(
    exports: DataFrame, output: str, size: int = 50_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``size`` resolved loans from the exports, stratified by loan status.

    Writes ``extract.csv`` with the known columns, a ``report`` of the counts, and ``absent_columns``
    with the known columns missing from each file.
    """
    spark = exports.sparkSession
    sampling_key = seeded_hash(["file_name", "line_no"], seed, "extract")
    records = parsing.parse_exports(exports).withColumn(DRAW, sampling_key)
    stratum = when(is_resolved(col("loan_status")), col("loan_status"))

    def filter_resolved(sizes: StratumSizes) -> StratumSizes:
        return {status: count for status, count in sizes.items() if status is not None}

    with cached(records.select("loan_status", DRAW)) as keys:
        selection = select_stratified(
            keys,
            stratum,
            lambda sizes: allocate_proportional_quotas(filter_resolved(sizes), size),
        )
    sample = materialize(
        records.where(selection.chosen).drop(DRAW).hint("rebalance"), "extract"
    )

    n_sampled = sum(selection.quotas.values())
    n_defaults = sum(selection.quotas.get(status, 0) for status in DEFAULT_STATUSES)
    counts = (
        sum(selection.sizes.values()),
        sum(filter_resolved(selection.sizes).values()),
        n_sampled,
    )
    report = create_local_dataframe(
        spark,
        [(*counts, n_defaults / n_sampled if n_sampled else None)],
        "n_read bigint, n_resolved bigint, n_drawn bigint, default_rate double",
    )
    missing_columns = parsing.file_headers(exports).select(
        "file_name",
        parsing.missing_header_columns(KNOWN_COLUMNS).alias("absent_columns"),
    )
    run_concurrently(
        spark,
        [
            lambda: write_csv(
                sample.select(*KNOWN_COLUMNS), join(output, "extract.csv")
            ),
            lambda: write_report(report, join(output, "report")),
            lambda: write_report(missing_columns, join(output, "absent_columns")),
        ],
    )
    return sample


def land_table(spark: SparkSession, table: str, output: str) -> StructType:
    """Copy the named table to ``loans.csv``, write an ingestion ``summary`` and return the table's schema."""
    source = spark.table(table)
    csv_path = join(output, "loans.csv")
    write_csv(source, csv_path)
    summary = create_local_dataframe(
        spark,
        [
            (
                table,
                source.count(),
                source.columns,
                find_missing_columns(source),
                csv_path,
            )
        ],
        "source string, n_rows bigint, column_names array<string>, missing_required array<string>, "
        "output_path string",
    )
    write_report(
        summary.withColumn("n_columns", F.size("column_names")), join(output, "summary")
    )
    return source.schema


def validate(loans: DataFrame, output: str) -> DataFrame:
    """Run data quality checks, write the nested ``validation`` report and return the column profile."""
    profile = build_quality_profile(loans)
    write_report(build_validation_report(profile), join(output, "validation"))
    return profile


def land_and_validate(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Copy the named table to CSV, then validate the copy, since that is what downstream steps read."""
    schema = land_table(spark, table, output)
    return validate(read_csv(spark, join(output, "loans.csv"), schema), output)


def read_loan_book(spark: SparkSession, book: str) -> DataFrame:
    """Read the current version of a loan book without its change-tracking columns."""
    return VersionedTable(spark, book).read().drop(*_CHANGE_COLUMNS)


def _upsert_loans(loans: DataFrame, updates: DataFrame) -> DataFrame:
    # Force sort-merge joins: both id sets look small enough to broadcast, but they grow with the loan book.
    existing_ids = (
        loans.select("id").distinct().withColumn("change_type", lit("updated"))
    )
    upserted = updates.join(existing_ids.hint("merge"), "id", "left").fillna(
        {"change_type": "inserted"}
    )
    # Adaptive query execution splits partitions skewed by heavily duplicated ids.
    unmatched = loans.join(updates.select("id").hint("merge"), "id", "left_anti")
    unchanged = unmatched.withColumns(
        {"change_type": lit("kept"), "source_file": lit(None).cast("string")}
    )
    return unchanged.select(*loans.columns, *_CHANGE_COLUMNS).unionByName(upserted)


def refresh_loan_book(
    exports: DataFrame, book: str, output: str, initial_loans: DataFrame | None = None
) -> DataFrame:
    """Upsert the latest record for each loan in the exports into the stored loan book.

    An incoming record fully replaces all rows with the same id. The update is atomic and idempotent: merging
    the same exports again writes no new version. ``initial_loans`` seeds the book if it does not exist yet.
    Returns the merged rows with ``change_type`` and ``source_file``, which are also stored in each version.
    """
    target = VersionedTable(exports.sparkSession, book)
    snapshot = (
        target.read() if target.version() or initial_loans is None else initial_loans
    )
    loans = snapshot.drop(*_CHANGE_COLUMNS)
    updates = materialize(
        parsing.get_latest_loan_records(exports, dict(loans.dtypes)), "loan-states"
    )
    merged = _upsert_loans(loans, updates)
    was_refreshed = target.version() and "change_type" in snapshot.columns
    if not (
        was_refreshed
        and updates.subtract(
            snapshot.where("change_type != 'kept'")[updates.columns]
        ).isEmpty()
    ):
        target.replace(merged)
        merged = target.read()

    change_types = ("inserted", "updated", "kept")
    change_counts = merged.agg(
        *(
            count_if(col("change_type") == name).alias(f"n_{name}")
            for name in change_types
        )
    )
    write_report(change_counts, join(output, "report"))
    return merged
