"""Clean raw loan data into labelled, complete training rows.

Cleaning is data-dependent: it drops sparse columns and the first level of each category. The rules
are fitted in one aggregation and applied as a filter and a projection, with no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
)

from riskframe.functions.columns import (
    FLOAT_TYPES,
    column,
    column_or_null,
    with_columns_no_pushdown,
    nan_to_null,
)
from riskframe.functions.features import default_label, derived_features, is_resolved
from riskframe.functions.text import (
    normalize_term,
    parse_decimal,
    parse_month_year,
    parse_percent,
    parse_years,
    strip,
)
from riskframe.loans import (
    AS_OF,
    LOAN_NUMERIC_FIELDS,
    CATEGORIES,
    DERIVED_INPUTS,
    LABEL,
)
from riskframe.runtime import create_local_dataframe

# Columns whose null rate across all rows exceeds this threshold are dropped.
MAX_MISSING_SHARE = 0.40

MODEL_INPUTS = (*LOAN_NUMERIC_FIELDS, *CATEGORIES, "earliest_cr_line")

_TEXT_PARSERS = {
    **dict.fromkeys(LOAN_NUMERIC_FIELDS, lambda text: parse_decimal(strip(text))),
    "int_rate": parse_percent,
    "revol_util": parse_percent,
    "emp_length": parse_years,
    "earliest_cr_line": parse_month_year,
}


def filter_resolved_loans(loans_df: DataFrame) -> DataFrame:
    """Filter to loans with a known outcome and add the label column."""
    status = col("loan_status")
    return loans_df.where(is_resolved(status)).withColumn(LABEL, default_label(status))


def cast_model_inputs(
    loans_df: DataFrame, columns: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Cast model inputs to their expected types. NaN, invalid values and missing columns become null."""
    dtypes = dict(loans_df.dtypes)
    parsed_cols, converted_cols = {}, {}
    for name in columns:
        if name in CATEGORIES:
            level = column_or_null(loans_df, name, "string")
            converted_cols[name] = normalize_term(level) if name == "term" else level
        elif dtypes.get(name) == "string":
            parsed_cols[name] = _TEXT_PARSERS[name](col(name))
        else:
            value = column_or_null(
                loans_df, name, "double" if name in LOAN_NUMERIC_FIELDS else "date"
            )
            converted_cols[name] = (
                nan_to_null(value) if dtypes.get(name) in FLOAT_TYPES else value
            )
    typed_df = loans_df.withColumns(converted_cols)
    return with_columns_no_pushdown(typed_df, parsed_cols) if parsed_cols else typed_df


def build_loan_features(loans_df: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Cast the model inputs and add the derived features. No rows are dropped."""
    return cast_model_inputs(loans_df).withColumns(derived_features(as_of))


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning rules and summary statistics fitted on a loan dataset."""

    n_rows: int
    n_resolved: int
    n_defaults: int
    missing_shares: Mapping[str, float]
    dropped: tuple[str, ...]
    base_levels: Mapping[str, str | None]

    @property
    def default_rate(self) -> float | None:
        return self.n_defaults / self.n_resolved if self.n_resolved else None

    @property
    def numeric_features(self) -> tuple[str, ...]:
        """The retained numeric columns, followed by the derived features with no dropped inputs."""
        dependencies = {
            **{name: (name,) for name in LOAN_NUMERIC_FIELDS},
            **DERIVED_INPUTS,
        }
        return tuple(
            name
            for name, inputs in dependencies.items()
            if set(inputs).isdisjoint(self.dropped)
        )

    @property
    def categories(self) -> tuple[str, ...]:
        return tuple(name for name in CATEGORIES if name not in self.dropped)

    def is_complete(self) -> Column:
        """Check that a ``build_loan_features`` row has no null numeric features. Categories may be null."""
        return reduce(and_, map(isnotnull, self.numeric_features), lit(True))

    def apply(
        self, loans_df: DataFrame, as_of: date = AS_OF, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return complete, resolved loans with id, label, numeric features, categories and ``keep``.

        Base levels are replaced with null because they have no indicator column.
        """
        category_cols = [
            nullif(name, lit(self.base_levels[name])).alias(name)
            for name in self.categories
        ]
        complete_df = build_loan_features(filter_resolved_loans(loans_df), as_of).where(
            self.is_complete()
        )
        id_col = column_or_null(loans_df, "id", "bigint").alias("id")
        return complete_df.select(
            id_col, LABEL, *self.numeric_features, *category_cols, *keep
        )


def fit_cleaning(
    loans_df: DataFrame,
    max_missing_share: float = MAX_MISSING_SHARE,
    audit: bool = False,
) -> CleaningRules:
    """Fit the cleaning rules in one pass. Null rates use all rows; base levels use resolved loans only.

    Only model inputs are profiled by default. Set ``audit`` to report other sparse columns as well.
    """
    # An unparseable date does not count as missing here, but its row is dropped later.
    typed_df = cast_model_inputs(
        loans_df, (*LOAN_NUMERIC_FIELDS, *CATEGORIES)
    ).withColumn(
        "earliest_cr_line", column_or_null(loans_df, "earliest_cr_line", "string")
    )
    columns = typed_df.columns if audit else MODEL_INPUTS
    label = default_label(col("loan_status"))
    stats = typed_df.agg(
        count("*").alias("n_rows"),
        count(label).alias("n_resolved"),
        count_if(label == 1).alias("n_defaults"),
        array(*(count(column(name)) for name in columns)).alias("n_present"),
        array(
            *(F.min(when(label.isNotNull(), col(name))) for name in CATEGORIES)
        ).alias("base"),
    ).first()
    null_rates = {
        name: (stats.n_rows - n_present) / stats.n_rows if stats.n_rows else 0.0
        for name, n_present in zip(columns, stats.n_present)
    }
    return CleaningRules(
        n_rows=stats.n_rows,
        n_resolved=stats.n_resolved,
        n_defaults=stats.n_defaults,
        missing_shares=null_rates,
        dropped=tuple(
            name
            for name, null_rate in null_rates.items()
            if null_rate > max_missing_share
        ),
        base_levels=dict(zip(CATEGORIES, stats.base)),
    )


def clean_loans(
    loans_df: DataFrame, as_of: date = AS_OF, keep: Sequence[str] = ()
) -> DataFrame:
    """Fit the default rules on ``loans_df`` and apply them."""
    return fit_cleaning(loans_df).apply(loans_df, as_of, keep)


def build_column_cleaning_report(
    spark: SparkSession, rules: CleaningRules
) -> DataFrame:
    """Report each profiled column's null rate and how cleaning handles it."""
    column_roles = {
        **dict.fromkeys(LOAN_NUMERIC_FIELDS, "feature"),
        **dict.fromkeys(CATEGORIES, "indicators"),
        "earliest_cr_line": "derived_only",
        **dict.fromkeys(rules.dropped, "too_sparse"),
        "id": "key",
        "loan_status": "label",
    }
    rows = [
        (name, null_rate, column_roles.get(name, "unused"))
        for name, null_rate in rules.missing_shares.items()
    ]
    return create_local_dataframe(
        spark, rows, "column_name string, missing_share double, fate string"
    )


def row_funnel(rules: CleaningRules, clean_df: DataFrame) -> DataFrame:
    """Return the row count and default rate at each cleaning stage: raw, resolved and complete."""
    n_raw = lit(rules.n_rows)
    n_resolved = lit(rules.n_resolved)
    n_complete = col("n_complete")
    stages = [
        ("raw", n_raw, n_raw, lit(None)),
        ("resolved", n_raw, n_resolved, lit(rules.default_rate)),
        ("complete", n_resolved, n_complete, col("rate")),
    ]
    stage_structs = [
        struct(
            lit(stage_no).alias("stage_no"),
            lit(stage).alias("stage"),
            n_after.cast("bigint").alias("n_rows"),
            (n_before - n_after).cast("bigint").alias("n_removed"),
            default_rate.cast("double").alias("default_rate"),
        )
        for stage_no, (stage, n_before, n_after, default_rate) in enumerate(
            stages, start=1
        )
    ]
    totals_df = clean_df.agg(count("*").alias("n_complete"), avg(LABEL).alias("rate"))
    return totals_df.select(inline(array(*stage_structs)))
