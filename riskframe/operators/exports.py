"""Parse CSV loan exports from (file_name, line_no, line_text) rows.

By default, line 1 of a file is a banner and line 2 is the header. Headers are joined onto the records,
so each record is parsed independently and no file has to fit in a single task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_repeat,
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    get,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from riskframe.functions.columns import column, with_columns_no_pushdown, nested_literal
from riskframe.functions.text import (
    csv_fields,
    has_unclosed_quote,
    is_decimal_number,
    is_integer,
    normalize_null_markers,
    parse_as,
)
from riskframe.loans import KNOWN_COLUMNS, REQUIRED_COLUMNS
from riskframe.operators.joins import join_lookup

HEADER_LINE = 2
FILE_REJECTED_REASON = "file_lacks_required_columns"


def _is_record(header_line: int) -> Column:
    return (col("line_no") > header_line) & (col("line_text") != "")


def parse_header_names(header_text: Column) -> Column:
    return when(header_text != "", csv_fields(header_text)).otherwise(array())


def missing_header_columns(
    expected_columns: tuple[str, ...] | Mapping[str, str],
) -> Column:
    """Return the ``expected_columns`` missing from ``column_names``, preserving their order."""
    return array_except(
        nested_literal(list(expected_columns), "array<string>"), "column_names"
    )


def file_headers(lines_df: DataFrame, header_line: int = HEADER_LINE) -> DataFrame:
    """Return each file's header, record count, last line number and missing required columns."""
    header = F.max(when(col("line_no") == header_line, col("line_text")))
    return (
        lines_df.groupBy("file_name")
        .agg(
            header.alias("header_text"),
            count_if(_is_record(header_line)).alias("n_records"),
            F.max("line_no").alias("last_line_no"),
        )
        .withColumn("column_names", parse_header_names(col("header_text")))
        .withColumn("missing_required", missing_header_columns(REQUIRED_COLUMNS))
    )


def split_records(
    lines_df: DataFrame,
    schema: Mapping[str, str] = KNOWN_COLUMNS,
    header_line: int = HEADER_LINE,
) -> DataFrame:
    """Split each non-empty line after the header into ``fields`` and validate it.

    ``defect`` is null for a valid record. ``is_full`` means its field count matches the header, and
    ``is_accepted`` means its file has all required columns. ``positions`` holds the field index of
    each column in ``schema``.
    """
    header_names = col("column_names")
    expected_names = nested_literal(list(schema), "array<string>")
    headers_df = (
        lines_df.where(col("line_no") == header_line)
        .withColumn("column_names", parse_header_names(col("line_text")))
        .select(
            "file_name",
            size(header_names).alias("n_columns"),
            (size(missing_header_columns(REQUIRED_COLUMNS)) == 0).alias("is_accepted"),
            transform(
                expected_names,
                lambda name: (array_position(header_names, name) - 1).cast("int"),
            ).alias("positions"),
        )
    )
    text = col("line_text")
    joined_df = join_lookup(
        lines_df.where(_is_record(header_line)),
        headers_df,
        ["file_name"],
        spread_by="line_no",
    )
    records_df = with_columns_no_pushdown(
        joined_df.fillna({"n_columns": 0, "is_accepted": False}),
        {"fields": csv_fields(text)},
    )
    n_extra_fields = size("fields") - col("n_columns")
    defect = when(has_unclosed_quote(text), "unbalanced_quotes").when(
        n_extra_fields > 0, "too_many_fields"
    )
    return records_df.withColumns({"defect": defect, "is_full": n_extra_fields == 0})


def filter_valid_records(records_df: DataFrame) -> DataFrame:
    return records_df.where(col("defect").isNull())


def cast_records(
    records_df: DataFrame, schema: Mapping[str, str] = KNOWN_COLUMNS
) -> DataFrame:
    """Cast the valid records from ``split_records(lines_df, schema)`` to the columns in ``schema``."""
    # One loop per type rather than one parser per column keeps the generated code small enough to JIT.
    dtypes = list(schema.values())
    indices_by_dtype = {
        dtype: [i for i, other in enumerate(dtypes) if other == dtype]
        for dtype in dtypes
    }

    def parse_fields(dtype: str) -> Column:
        positions = array(*(col("positions")[i] for i in indices_by_dtype[dtype]))
        raw_values = transform(
            positions, lambda position: normalize_null_markers(get("fields", position))
        )
        return transform(raw_values, lambda text: parse_as(text, dtype)).alias(dtype)

    values = [
        column(dtype)[indices_by_dtype[dtype].index(i)]
        for i, dtype in enumerate(dtypes)
    ]
    parsed_df = filter_valid_records(records_df).select(
        "file_name", "line_no", *map(parse_fields, indices_by_dtype)
    )
    return parsed_df.select(
        "file_name", "line_no", *(v.alias(name) for v, name in zip(values, schema))
    )


def parse_exports(
    lines_df: DataFrame, schema: Mapping[str, str] = KNOWN_COLUMNS
) -> DataFrame:
    """Parse the valid records of all files into one typed table. Columns missing from a file are null."""
    return cast_records(split_records(lines_df, schema), schema)


def rejected_records(records_df: DataFrame) -> DataFrame:
    """Return records that are malformed or belong to a rejected file, with the rejection reason."""
    reason = coalesce("defect", when(~col("is_accepted"), FILE_REJECTED_REASON))
    return records_df.select(
        "file_name", "line_no", "line_text", reason.alias("reason")
    ).dropna()


def file_summaries(headers_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Count valid and malformed records per file in ``file_headers`` and flag whether it can be ingested."""
    malformed_counts_df = (
        rejected_df.where(col("reason") != FILE_REJECTED_REASON)
        .groupBy("file_name")
        .count()
    )
    n_malformed = coalesce("count", lit(0))
    return headers_df.join(malformed_counts_df, "file_name", "left").select(
        "file_name",
        (col("n_records") - n_malformed).alias("n_rows"),
        n_malformed.alias("n_bad"),
        size("column_names").alias("n_columns"),
        "column_names",
        "missing_required",
        (size("missing_required") == 0).alias("landed"),
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer each file's column types from all its valid records. Missing known columns are marked absent.

    As in pandas, integer columns with nulls and all-null columns are inferred as float.
    """
    # Pad short records with nulls so their omitted fields count as missing.
    padding = array_repeat(lit(None).cast("string"), col("n_columns") - size("fields"))
    fields_df = filter_valid_records(split_records(lines_df)).select(
        "file_name", posexplode(concat("fields", padding)).alias("position", "field")
    )
    value = normalize_null_markers(col("field"))
    stats_df = fields_df.groupBy(
        "file_name", (col("position") + 1).alias("header_position")
    ).agg(
        count_if(value.isNull()).alias("n_missing"),
        bool_and(is_integer(value)).alias("all_whole"),
        bool_and(is_decimal_number(value)).alias("all_decimal"),
    )
    columns_df = file_headers(lines_df).select(
        "file_name",
        size("column_names").alias("n_columns"),
        posexplode(concat("column_names", missing_header_columns(KNOWN_COLUMNS))).alias(
            "position", "column_name"
        ),
    )
    header_position = when(col("position") < col("n_columns"), col("position") + 1)
    in_header = col("header_position").isNotNull()
    inferred_type = (
        when(~in_header, "absent")
        .when(col("all_whole") & (col("n_missing") == 0), "integer")
        .when(~col("all_decimal"), "text")
        .otherwise("float")
    )
    return (
        columns_df.withColumn("header_position", header_position)
        .join(stats_df, ["file_name", "header_position"], "left")
        .select(
            "file_name",
            "column_name",
            col("column_name").isin(*KNOWN_COLUMNS).alias("is_known"),
            "header_position",
            inferred_type.alias("inferred_type"),
            when(in_header, coalesce("n_missing", lit(0))).alias("n_missing"),
        )
    )


def get_latest_loan_records(
    lines_df: DataFrame, schema: Mapping[str, str]
) -> DataFrame:
    """Return the latest full record for each loan id in the accepted files, with its ``source_file``."""
    records_df = split_records(lines_df, schema).where(
        col("is_accepted") & col("is_full")
    )
    loans_df = cast_records(records_df, schema).where(col("id").isNotNull())
    non_key_columns = [name for name in schema if name != "id"]
    record = struct(*non_key_columns, col("file_name").alias("source_file"))
    latest_record = max_by(record, struct("file_name", "line_no"))
    return (
        loans_df.groupBy("id")
        .agg(latest_record.alias("latest"))
        .select("id", "latest.*")
    )
