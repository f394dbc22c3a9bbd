"""Streaming ingestion of loan exports."""

from functools import partial
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, size

from riskframe.functions.features import is_resolved
from riskframe.loans import KNOWN_COLUMNS
from riskframe.operators import exports
from riskframe.runtime import run_concurrently
from riskframe.sources.export_files import (
    list_hidden_deliveries,
    list_deliveries,
    delivery_path_columns,
    read_export_files,
)
from riskframe.sources.tables import read_append_only_table, write_report
from riskframe.streaming.sinks import StreamConfig, append_batch, run_stream

# Default limit on files per micro-batch, which bounds the list of names collected to the driver.
MAX_FILES_PER_BATCH = 10_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_LANDED_SCHEMA = ", ".join(
    [
        "file_name string, line_no bigint",
        *(f"{name} {dtype}" for name, dtype in KNOWN_COLUMNS.items()),
    ]
)


def land_export_stream(
    spark: SparkSession,
    source: str,
    output: str,
    header_line: int = exports.HEADER_LINE,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Append the typed records of each CSV export that arrives in ``source`` to ``landed`` exactly once.

    An export is a single file or a folder of consecutive part files. It must arrive atomically, for example by
    being moved into ``source``. Each export is validated against its own header. All raw lines are archived in
    ``received``. Rejected records go to ``quarantine`` and rejected exports to ``refused``. ``unread`` lists
    exports that are empty or that Spark treats as hidden, as of the last time the stream started or stopped.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    reader = reader.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=pace.files_per_batch or MAX_FILES_PER_BATCH,
    )
    # Stream only the names. The first part file discovered triggers ingestion of the whole export.
    new_exports = (
        reader.load(source)
        .select(*delivery_path_columns(spark, source))
        .select("file_name")
        .distinct()
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not (file_names := [name for (name,) in batch.collect()]):
            return
        lines = append_batch(
            read_export_files(spark, source, file_names),
            join(output, "received"),
            batch_id,
        )
        records = exports.split_records(lines, header_line=header_line)
        tables = {
            "landed": exports.cast_records(records.where("is_accepted")),
            "quarantine": exports.rejected_records(records),
            "refused": exports.file_headers(lines, header_line).where(
                size("missing_required") > 0
            ),
        }
        writes = [
            partial(append_batch, df, join(output, name), batch_id)
            for name, df in tables.items()
        ]
        run_concurrently(spark, writes)

    def report_skipped_exports() -> None:
        non_empty_files = spark.read.format("binaryFile").load(
            source, recursiveFileLookup=True
        )
        non_empty_exports = non_empty_files.select(
            *delivery_path_columns(spark, source)
        )
        empty_exports = list_deliveries(spark, source).join(
            non_empty_exports, "file_name", "left_anti"
        )
        skipped_by_reason = {
            "empty": empty_exports,
            "hidden": list_hidden_deliveries(spark, source),
        }
        skipped = (
            df.withColumn("reason", lit(reason))
            for reason, df in skipped_by_reason.items()
        )
        write_report(DataFrame.union(*skipped), join(output, "unread"))

    if pace.interval:
        report_skipped_exports()
    run_stream(new_exports, "append", process_batch, output, pace)
    report_skipped_exports()
    return read_append_only_table(spark, join(output, "landed"), _LANDED_SCHEMA)


def compute_control_totals(landed: DataFrame) -> DataFrame:
    """Compute control totals per file to reconcile the landed table with the source exports."""
    return landed.groupBy("file_name").agg(
        count("*").alias("n_rows"),
        count_if(is_resolved(col("loan_status"))).alias("n_resolved"),
        F.sum("loan_amnt").alias("total_amount"),
    )
