"""Parse numbers, dates and CSV fields from string columns. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    btrim,
    concat,
    find_in_set,
    length,
    lit,
    make_date,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from riskframe.functions.columns import nested_literal

WHITESPACE = " \t\n\r\f\v"

# Strings that represent a missing value in CSV files.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Spark's casts also accept strings such as "1d" and "Infinity", so validate the format first.
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_MONTH_YEAR_PATTERN = rf"\A(?:{'|'.join(MONTHS)})-\d{{4}}\z"
_ISO_DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z"

# Matches a field and its trailing comma. Possessive quantifiers avoid a stack overflow on very long fields.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def strip(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(WHITESPACE))


def normalize_null_markers(text: Column) -> Column:
    return when(
        ~array_contains(nested_literal(NULL_MARKERS, "array<string>"), text), text
    )


def is_integer(text: Column) -> Column:
    return text.rlike(_INTEGER_PATTERN)


def is_decimal_number(text: Column) -> Column:
    return text.rlike(_DECIMAL_PATTERN)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double."""
    number = text.try_cast("double")
    return when(is_decimal_number(text) & (F.abs(number) < float("inf")), number)


def parse_as(text: Column, dtype: str) -> Column:
    """Parse a string as the SQL type ``dtype``. Integer types accept only whole numbers within range."""
    if dtype == "double":
        return parse_decimal(text)
    if dtype in ("int", "bigint"):
        return when(is_integer(text), text.try_cast(dtype))
    return text.try_cast(dtype)


def parse_percent(text: Column) -> Column:
    """Parse a percentage string, e.g. ``" 13.5%"`` becomes 13.5."""
    return parse_decimal(strip(replace(text, lit("%"))))


def parse_years(text: Column) -> Column:
    """Extract the years from an employment length such as ``"10+ years"``; ``"< 1 year"`` becomes 0."""
    years = regexp_extract(text, r"\d+(?:\.\d+)?", 0).try_cast("double")
    return when(strip(text).startswith("<") & (years == 1), 0.0).otherwise(years)


def normalize_term(text: Column) -> Column:
    """Trim a loan term and remove its unit, e.g. ``" 36 months"`` becomes ``"36"``."""
    return replace(strip(text), lit(" months"))


def parse_month_year(text: Column) -> Column:
    """Parse a string such as ``Aug-2003`` as the first day of that month."""
    month = find_in_set(substring(text, 1, 3), lit(",".join(MONTHS)))
    year = substring(text, 5, 4).try_cast("int")
    return when(text.rlike(_MONTH_YEAR_PATTERN), make_date(year, month, lit(1)))


def parse_date(text: Column) -> Column:
    """Parse a date formatted like ``2003-08-17`` or ``Aug-2003``."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date")).otherwise(
        parse_month_year(text)
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a CSV line has an odd number of quotes, e.g. when truncated inside a quoted field."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def csv_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of unquoted fields."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = substring(field, 2, length(field) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)
