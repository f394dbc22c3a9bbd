"""Prepare loan applications from JSON requests, the loan officer form and the prediction log for scoring."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    size,
    struct,
    to_json,
    transform,
    upper,
    when,
    xxhash64,
)

from riskframe.functions.columns import (
    column_or_null,
    with_columns_no_pushdown,
    matching_names,
    nan_to_null,
)
from riskframe.functions.features import derived_features
from riskframe.functions.text import normalize_term, parse_date, parse_decimal, strip
from riskframe.loans import (
    AS_OF,
    CATEGORIES,
    CATEGORY_DEFAULTS,
    NUMERIC_DEFAULTS,
    NUMERIC_FIELDS,
    REQUIRED_FIELDS,
)

OK = "ok"
MALFORMED = "malformed"
BAD_NUMBER = "bad_number"

TEXT_FIELDS = (*CATEGORIES, "earliest_cr_line")

# Imputed when an application has no valid earliest credit line date.
DEFAULT_CREDIT_AGE_YEARS = 10.0

# Numeric fields on the loan officer form. Counts are truncated to whole numbers.
FORM_AMOUNTS = (
    "loan_amnt",
    "int_rate",
    "installment",
    "annual_inc",
    "dti",
    "revol_bal",
    "revol_util",
)
FORM_COUNTS = ("open_acc", "total_acc", "pub_rec", "delinq_2yrs")

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Any character in a JSON key may be written as a Unicode escape.
_TEXT_FIELD_NAME = "|".join(
    "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
    for name in TEXT_FIELDS
)
# The JSON parser would reformat numbers such as 60.50 or -0, so numbers in text fields are quoted before parsing.
_NUMBER_IN_TEXT_FIELD = rf'("(?:{_TEXT_FIELD_NAME})"\s*:\s*)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'

_CATEGORY_NORMALIZERS = {
    "grade": lambda text: upper(strip(text)),
    "home_ownership": lambda text: upper(strip(text)),
    "purpose": lambda text: replace(lower(strip(text)), lit(" "), lit("_")),
    "term": normalize_term,
    "verification_status": strip,
}


def _parse_request_data(payload: Column) -> Column:
    """Parse the fields of ``data`` as strings, returning null unless the payload is a single valid JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is wrapped in an
    array between two sentinels holding its hash, which keep their positions only if the payload is well formed.
    """
    fields_ddl = ", ".join(
        f"{name}: string" for name in (*NUMERIC_FIELDS, *TEXT_FIELDS)
    )
    schema = (
        f"items array<struct<data: struct<{fields_ddl}>, seal: string>>, error string"
    )
    sentinel = xxhash64(payload).cast("string")
    body = regexp_replace(payload, _NUMBER_IN_TEXT_FIELD, '$1"$2"')
    wrapped_json = concat(
        lit('{"items":[{"seal":'),
        sentinel,
        lit("},"),
        body,
        lit(',{"seal":'),
        sentinel,
        lit("}]}"),
    )

    def extract_valid_data(parsed: Column) -> Column:
        before, request, after = (get(parsed["items"], i) for i in range(3))
        return when(
            parsed.error.isNull()
            & (before.seal == sentinel)
            & (after.seal == sentinel),
            request.data,
        )

    return transform(
        array(from_json(wrapped_json, schema, _STRICT_JSON)), extract_valid_data
    )[0]


def parse_payloads(requests: DataFrame) -> DataFrame:
    """Add ``request_status``, plus ``missing_required`` and the typed fields (null unless the status is ok).

    Quoted numbers are accepted. ``payload`` is retained only for requests that may need to be quarantined.
    """
    data = col("_data")
    raw_numbers = array(*(data[name] for name in NUMERIC_FIELDS))
    parsed_numbers = col("_numbers")
    has_invalid_number = size(array_compact(parsed_numbers)) < size(
        array_compact(raw_numbers)
    )
    status = (
        when(data.isNull(), MALFORMED)
        .when(has_invalid_number, BAD_NUMBER)
        .otherwise(OK)
    )

    parsed_df = with_columns_no_pushdown(
        requests, {"_data": _parse_request_data(col("payload"))}
    )
    parsed_df = parsed_df.withColumn(
        "_numbers", transform(transform(raw_numbers, strip), parse_decimal)
    )
    parsed_df = with_columns_no_pushdown(parsed_df, {"request_status": status})

    is_valid = col("request_status") == OK
    fields = {name: parsed_numbers[i] for i, name in enumerate(NUMERIC_FIELDS)}
    fields |= {name: data[name] for name in TEXT_FIELDS}
    missing_fields = matching_names(
        {name: fields[name].isNull() for name in REQUIRED_FIELDS}
    )
    typed_df = parsed_df.select(
        *requests.columns,
        "request_status",
        when(is_valid, missing_fields).alias("missing_required"),
        *(when(is_valid, value).alias(name) for name, value in fields.items()),
    )
    return typed_df.withColumn("payload", when(~is_complete_request(), col("payload")))


def is_valid_request() -> Column:
    return col("request_status") == OK


def is_complete_request() -> Column:
    """Return whether a parsed request is valid and has every required field."""
    return is_valid_request() & (size("missing_required") == 0)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Parse requests and deduplicate by ``request_id``. Parsing first keeps large payloads out of the shuffle."""
    return parse_payloads(requests).dropDuplicates(["request_id"])


def submitted_fields_json() -> Column:
    """Serialise a parsed request's submitted fields to JSON, without applying defaults."""
    return to_json(struct(*NUMERIC_FIELDS, *TEXT_FIELDS), {"ignoreNullFields": "true"})


def quarantine_requests(parsed_df: DataFrame, condition: Column) -> DataFrame:
    """Return the invalid or incomplete requests selected by ``condition``, with payload and rejection reason."""
    missing_reason = concat(lit("missing "), array_join("missing_required", ", "))
    reason = when(is_valid_request(), missing_reason).otherwise(col("request_status"))
    return parsed_df.where(condition).select(
        "request_id", "endpoint_id", "payload", reason.alias("reason")
    )


def build_application_features(
    applications_df: DataFrame,
    as_of: date = AS_OF,
    defaults: Mapping[str, float] = NUMERIC_DEFAULTS,
) -> DataFrame:
    """Impute missing values, normalise categorical fields and add derived features.

    Unlike in training, no rows are dropped: a ratio without a positive denominator is set to 0.
    """
    imputed_cols = {
        name: coalesce(nan_to_null(column_or_null(applications_df, name)), lit(default))
        for name, default in defaults.items()
    }
    for name, default in CATEGORY_DEFAULTS.items():
        category = coalesce(
            column_or_null(applications_df, name, "string"), lit(default)
        )
        imputed_cols[name] = _CATEGORY_NORMALIZERS[name](category)
    if dict(applications_df.dtypes).get("earliest_cr_line") == "string":
        imputed_cols["earliest_cr_line"] = parse_date(col("earliest_cr_line"))
    else:
        imputed_cols["earliest_cr_line"] = column_or_null(
            applications_df, "earliest_cr_line", "date"
        )

    fallbacks = {"credit_age_years": DEFAULT_CREDIT_AGE_YEARS}
    derived_cols = {
        name: coalesce(value, lit(fallbacks.get(name, 0)))
        for name, value in derived_features(as_of).items()
    }
    return applications_df.withColumns(imputed_cols).withColumns(derived_cols)


def request_applications(requests: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Build features for valid requests, deduplicated by ``request_id``."""
    valid_df = (
        parse_payloads(requests)
        .where(is_valid_request())
        .dropDuplicates(["request_id"])
    )
    return build_application_features(valid_df, as_of)


def build_form_features(entries_df: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Build features for form entries, treating blank numeric fields as 0. ``n_blank`` counts the blank fields."""
    form_cols = {name: nan_to_null(col(name)) for name in (*FORM_AMOUNTS, *FORM_COUNTS)}
    form_cols |= {name: nullif(name, lit("")) for name in CATEGORIES}
    n_blank = sum(value.isNull().cast("int") for value in form_cols.values())
    form_cols |= {name: form_cols[name] - form_cols[name] % 1 for name in FORM_COUNTS}
    defaults = NUMERIC_DEFAULTS | dict.fromkeys((*FORM_AMOUNTS, *FORM_COUNTS), 0.0)
    return build_application_features(
        entries_df.withColumns({"n_blank": n_blank, **form_cols}), as_of, defaults
    )
