"""Exploratory data analysis of a new loan book."""

from collections.abc import Callable
from datetime import date
from functools import partial
from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from riskframe.loans import AS_OF, KEY_FEATURES, LABEL
from riskframe.operators import profiling
from riskframe.operators.cleaning import filter_resolved_loans, cast_model_inputs
from riskframe.operators.correlation import correlation_table, rank_by_abs_correlation
from riskframe.operators.encoding import MAX_LEVELS
from riskframe.operators.histograms import outcome_histograms
from riskframe.plans.preparation import preprocess
from riskframe.runtime import run_concurrently
from riskframe.sources.tables import publish_report

# Categorical columns to break default rates down by, keyed by the name used in the report.
_BREAKDOWN_COLUMNS = {
    "grade": "grade",
    "purpose": "purpose",
    "ownership": "home_ownership",
}


def explore(
    loans: DataFrame, output: str, as_of: date = AS_OF, max_levels: int = MAX_LEVELS
) -> DataFrame:
    """Write the clean table and one JSON report per analysis, and return the key findings."""
    prepared = preprocess(loans, output, as_of, max_levels=max_levels)
    resolved = filter_resolved_loans(loans)
    report_builders: dict[str, Callable[[], DataFrame]] = {
        "histograms": lambda: outcome_histograms(loans, prepared.rules, as_of),
        "clean_summary": lambda: profiling.describe(prepared.table, prepared.layout),
        "correlations": lambda: correlation_table(
            cast_model_inputs(resolved, KEY_FEATURES), [*KEY_FEATURES, LABEL]
        ),
        "preview": lambda: profiling.preview(loans, "id"),
        "column_types": lambda: profiling.type_counts(loans),
        "missing": lambda: profiling.rank_missing(loans),
        "statuses": lambda: profiling.status_counts(resolved),
    }
    for breakdown, column_name in _BREAKDOWN_COLUMNS.items():
        report_builders[f"default_rate_by_{breakdown}"] = partial(
            profiling.default_rates, resolved, column_name
        )

    def run_report(name: str) -> DataFrame:
        return publish_report(report_builders[name](), join(output, name))

    results = run_concurrently(
        loans.sparkSession, [partial(run_report, name) for name in report_builders]
    )
    reports = dict(zip(report_builders, results))

    def get_riskiest_level(breakdown: str, column_name: str) -> DataFrame:
        rates = reports[f"default_rate_by_{breakdown}"]
        return (
            rates.orderBy(*profiling.default_rate_sort_order(column_name))
            .limit(1)
            .select(column_name)
        )

    n_sparse = reports["missing"].agg(count_if("too_sparse").cast("int"))
    most_correlated = rank_by_abs_correlation(reports["correlations"], LABEL).where(
        col("place") == 1
    )
    findings = loans.sparkSession.range(1, numPartitions=1).select(
        lit(prepared.rules.n_rows).cast("bigint").alias("n_rows"),
        lit(len(loans.columns)).alias("n_columns"),
        n_sparse.scalar().alias("n_sparse_columns"),
        lit(prepared.rules.n_resolved).cast("bigint").alias("n_resolved"),
        lit(prepared.rules.default_rate).cast("double").alias("default_rate"),
        *(
            get_riskiest_level(*entry).scalar().alias(f"riskiest_{entry[0]}")
            for entry in _BREAKDOWN_COLUMNS.items()
        ),
        most_correlated.select("feature").scalar().alias("strongest_feature"),
        lit(prepared.n_clean).cast("bigint").alias("n_clean"),
        lit(prepared.default_rate).cast("double").alias("clean_default_rate"),
    )
    return publish_report(findings, join(output, "findings"))
