"""Read and write Parquet tables and JSON reports."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.runtime import create_local_dataframe
from riskframe.sources.csv_files import read_csv
from riskframe.sources.files import exists, is_write_complete


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a table by location: ``table:NAME`` for the catalog, ``*.csv`` for CSV, otherwise Parquet."""
    if location.startswith("table:"):
        return spark.table(location.removeprefix("table:"))
    if location.rstrip("/").endswith((".csv", ".csv.gz")):
        return read_csv(spark, location)
    return spark.read.parquet(location)


def write_table(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``location`` and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(location, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(location)


def read_append_only_table(
    spark: SparkSession, location: str, schema: str
) -> DataFrame:
    """Read a Parquet table with one subfolder per write. Return an empty DataFrame if it does not exist yet."""
    if not exists(spark, location):
        return create_local_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(location)
    )


def write_report(df: DataFrame, location: str) -> None:
    """Overwrite the report at ``location`` with one JSON document per row. Timestamps are in UTC."""
    df.write.mode("overwrite").options(ignoreNullFields=False, timeZone="UTC").json(
        location
    )


def read_report(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read a JSON report, failing if it is missing, partially written or malformed."""
    if not is_write_complete(spark, location):
        raise FileNotFoundError(f"No finished report at {location}")
    return spark.read.schema(schema).option("mode", "FAILFAST").json(location)


def publish_report(df: DataFrame, location: str) -> DataFrame:
    """Write a report and read it back, so that downstream actions do not recompute it."""
    write_report(df, location)
    return df.sparkSession.read.schema(df.schema).json(location)
