"""Tests for number, date and CSV parsing. All malformed inputs are synthetic."""

import csv
import io
from datetime import date

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from riskframe.functions import text
from riskframe.runtime import create_local_dataframe
from riskframe.sources.csv_files import read_csv, write_csv
from tests.support import NAN

HYPOTHESIS_SETTINGS = settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def apply_column_function(spark, function, values):
    rows = (
        create_local_dataframe(spark, zip(values), "value string")
        .select(function(col("value")))
        .collect()
    )
    return [row[0] for row in rows]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.parse_percent,
            {" 13.5%": 13.5, "7\t": 7.0, "-.5 %": -0.5, "12,5%": None, "%": None},
        ),
        (
            text.parse_decimal,
            {"1e3": 1000.0, "1d": None, "NaN": None, "1e999": None, "1\n": None},
        ),
        (
            text.parse_years,
            {"10+ years": 10.0, "< 1 year": 0.0, "1 year": 1.0, "n/a": None},
        ),
        (text.normalize_term, {" 36 months": "36", "60 months\t": "60", None: None}),
        (
            text.parse_month_year,
            {"Aug-2003": date(2003, 8, 1), "Okt-2001": None, "Aug-03": None},
        ),
        (
            text.parse_date,
            {"2010-01-31": date(2010, 1, 31), "2010-02-30": None, "2010-01": None},
        ),
        (
            lambda value: text.parse_as(value, "int"),
            {"+4": 4, "4.0": None, "2147483648": None},
        ),
    ],
)
def test_parsers_handle_valid_and_invalid_formats(spark, function, cases):
    assert apply_column_function(spark, function, cases) == list(cases.values())


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.text('ab ,"\\é', max_size=5), min_size=1, max_size=5), min_size=60
    )
)
def test_csv_fields_parses_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        apply_column_function(spark, text.csv_fields, buffer.getvalue().splitlines())
        == records
    )


def test_long_quoted_field_is_not_truncated(spark):
    field = 'say "x", ' * 20_000
    line = '1,"' + field.replace('"', '""') + '",'
    assert apply_column_function(spark, text.csv_fields, [line]) == [["1", field, ""]]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.text('a ,"\\\n\r\t\0#é😀', max_size=6), st.floats()), min_size=80
    )
)
def test_csv_round_trip_preserves_values(spark, tmp_path_factory, rows):
    csv_dir = tmp_path_factory.mktemp("csv")
    df = create_local_dataframe(
        spark, [(*row, n) for n, row in enumerate(rows)], "a string, b double, n int"
    )
    write_csv(df, str(csv_dir))
    expected = [(a or None, b if b == b else None, n) for n, (a, b) in enumerate(rows)]
    assert read_csv(spark, str(csv_dir), df.schema).orderBy("n").collect() == expected

    parts = (
        io.StringIO(part.read_bytes().decode(), newline="")
        for part in csv_dir.glob("*.csv")
    )
    stdlib_values = {
        int(row["n"]): row["a"] for part in parts for row in csv.DictReader(part)
    }
    assert stdlib_values == {n: a for n, (a, _) in enumerate(rows)}


def test_csv_schema_inference_ignores_null_markers(spark, tmp_path):
    path = tmp_path / "loans.csv"
    path.write_text("id,dti,int_rate,blank\n1,NA,5%,\nnull,2.5,7,n/a\n")
    df = read_csv(spark, str(path))
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "double", "string", "double"]
    assert df.collect() == [(1, None, "5%", None), (None, 2.5, "7", None)]


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    write_csv(
        create_local_dataframe(spark, [(NAN, 1.0)], "a double, b double"), str(tmp_path)
    )
    swapped_schema = create_local_dataframe(spark, [], "b double, a double").schema
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), swapped_schema).collect()
