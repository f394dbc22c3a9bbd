"""Batch and streaming readers for scoring requests and logged predictions."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from riskframe.loans import CATEGORIES, NUMERIC_FIELDS
from riskframe.sources.files import is_file

REQUEST_SCHEMA = (
    "request_id bigint, endpoint_id bigint, requested_at timestamp, logged_at timestamp, "
    "payload string"
)

PREDICTION_SCHEMA = ", ".join(
    [
        "prediction_id bigint, endpoint_id bigint, scored_at timestamp, logged_at timestamp",
        *(f"{name} double" for name in NUMERIC_FIELDS),
        *(f"{name} string" for name in CATEGORIES),
        "earliest_cr_line date, default_probability double",
        "attributions array<struct<feature: string, contribution: double>>, loan_status string",
    ]
)


def read_requests(spark: SparkSession, location: str) -> DataFrame:
    """Read requests as JSON Lines if the location ends in ``.json`` or ``.jsonl``, otherwise as Parquet."""
    reader = spark.read.schema(REQUEST_SCHEMA)
    if location.rstrip("/").endswith((".json", ".jsonl")):
        return reader.option("mode", "FAILFAST").json(location)
    return reader.parquet(location)


def stream_table(
    spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream that picks up new files."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, location):
        # The file source requires a directory or a glob, so match a single file with a glob.
        parent, name = posixpath.split(location)
        location = posixpath.join(parent, "{" + name + "}")
    return reader.parquet(location)
