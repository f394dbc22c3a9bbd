"""Readers that load underwriting policy documents as a (file_name, doc_text) DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    posexplode,
    regexp_extract,
    split,
    substring_index,
)

from riskframe.functions.text import strip
from riskframe.sources.export_files import source_file_name

# Each document in a bundle starts with a "FILE: name" line, optionally surrounded by "=" separator lines.
_DOCUMENT_START = r"(?m)^(?:=+\r?\n)?FILE:[ \t]*"
_NAME_AND_TEXT = r"(?s)\A([^\r\n]*)(?:\r?\n=+(?=\r?\n|\z))?(.*)"


def read_policy_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file as one document, trimming leading and trailing whitespace."""
    return spark.read.text(folder, wholetext=True).select(
        source_file_name().alias("file_name"), strip(col("value")).alias("doc_text")
    )


def read_policy_bundle(spark: SparkSession, location: str) -> DataFrame:
    """Split a bundle into documents, each named after the basename of the path on its ``FILE:`` line."""
    sections = spark.read.text(location, wholetext=True).select(
        posexplode(split("value", _DOCUMENT_START)).alias("position", "section")
    )
    path = strip(regexp_extract("section", _NAME_AND_TEXT, 1))
    return sections.where(col("position") > 0).select(
        substring_index(path, "/", -1).alias("file_name"),
        strip(regexp_extract("section", _NAME_AND_TEXT, 2)).alias("doc_text"),
    )


def read_policies(spark: SparkSession, location: str) -> DataFrame:
    """Read and trim policy documents from a ``*.parquet`` table, a ``*.txt`` bundle or a directory of files."""
    if location.rstrip("/").endswith(".parquet"):
        documents = spark.read.parquet(location)
        return documents.select("file_name", strip(col("doc_text")).alias("doc_text"))
    if location.endswith(".txt"):
        return read_policy_bundle(spark, location)
    return read_policy_folder(spark, location)
