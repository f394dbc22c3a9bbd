"""Read and write CSV with headers, preserving whitespace, quotes, backslashes and line breaks."""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    lit,
    replace,
    transform,
    when,
)
from pyspark.sql.types import StructType

from riskframe.functions.columns import column, nans_to_null
from riskframe.functions.text import is_decimal_number, normalize_null_markers, parse_as

# Escape embedded quotes by doubling them, and do not trim whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files cannot be split across tasks, so cap the number of rows per file.
ROWS_PER_FILE = 500_000

_TYPE_WIDENING_ORDER = ("bigint", "double", "string")


def csv_writer(df: DataFrame) -> DataFrameWriter:
    return nans_to_null(df).write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE
    )


def write_csv(df: DataFrame, location: str) -> None:
    """Overwrite ``location`` with CSV files, each with a header row."""
    csv_writer(df).mode("overwrite").csv(location)


def read_csv(
    spark: SparkSession,
    location: str,
    schema: StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV with a header row, treating empty fields and markers such as ``NA`` as null.

    Without a schema, types are inferred from all rows in an extra pass. With a schema, a mismatched
    header raises an error instead of silently misaligning columns. If no field contains a line break,
    disable ``multi_line`` so that large files can be split across tasks.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, enforceSchema=False
    )
    raw_df = reader.csv(location, schema=schema)
    string_columns = [name for name, dtype in raw_df.dtypes if dtype == "string"]
    df = raw_df.withColumns(
        {name: normalize_null_markers(column(name)) for name in string_columns}
    )
    if schema is not None:
        return nans_to_null(df)
    inferred_dtypes = zip(df.columns, _infer_types(df))
    return df.withColumns(
        {name: column(name).cast(dtype) for name, dtype in inferred_dtypes}
    )


def read_fields(spark: SparkSession, location: str, width: int) -> DataFrame:
    """Read the first ``width`` ``fields`` of every header and record under a directory, regardless of schema."""
    schema = ", ".join(f"field_{index} string" for index in range(width))
    reader = spark.read.options(
        **(_CSV_OPTIONS | {"header": False}), multiLine=True, recursiveFileLookup=True
    )
    return reader.csv(location, schema=schema).select(
        "_metadata", array("*").alias("fields")
    )


def format_csv_record(fields: Column) -> Column:
    """Serialize an array of fields as a CSV record with every field quoted."""
    escaped = transform(fields, lambda field: replace(field, lit('"'), lit('""')))
    return concat(lit('"'), array_join(escaped, '","', ""), lit('"'))


def _infer_types(df: DataFrame) -> list[str]:
    max_ranks = df.agg(
        *(F.max(_type_rank(column(name))) for name in df.columns)
    ).first()
    return [
        "double" if rank is None else _TYPE_WIDENING_ORDER[rank] for rank in max_ranks
    ]


def _type_rank(text: Column) -> Column:
    return (
        when(parse_as(text, "bigint").isNotNull(), 0)
        .when(is_decimal_number(text), 1)
        .when(text.isNotNull(), 2)
    )
