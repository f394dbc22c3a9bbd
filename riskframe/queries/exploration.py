"""Exploratory queries for loan data profiling and default rate analysis."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.loans import KEY_FEATURES, LABEL
from riskframe.operators import correlation, profiling
from riskframe.operators.cleaning import (
    fit_cleaning,
    filter_resolved_loans,
    cast_model_inputs,
)
from riskframe.operators.encoding import FeatureLayout, indicator_counts
from riskframe.operators.histograms import outcome_histograms
from riskframe.plans.exploration import explore
from riskframe.runtime import materialize, scratch_folder
from riskframe.sources.tables import load_table


def _load_resolved_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_resolved_loans(load_table(spark, data_dir, "loans"))


def explore_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploratory analysis and return a single-row summary."""
    return explore(
        load_table(spark, data_dir, "loans"), scratch_folder(spark, "exploration")
    )


def null_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank loan columns by null rate and flag those too sparse to keep."""
    return profiling.rank_missing(load_table(spark, data_dir, "loans"))


def duplicate_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate loan IDs, including exact duplicates and conflicting versions."""
    return profiling.find_duplicate_keys(load_table(spark, data_dir, "loans"), "id")


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resolved loans by status and outcome."""
    return profiling.status_counts(_load_resolved_loans(spark, data_dir))


def default_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate for each loan grade."""
    return profiling.rank_default_rates(_load_resolved_loans(spark, data_dir), "grade")


def default_rate_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank loan purposes by descending default rate."""
    return profiling.rank_default_rates(
        _load_resolved_loans(spark, data_dir), "purpose"
    )


def default_rate_by_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank home ownership categories by descending default rate."""
    return profiling.rank_default_rates(
        _load_resolved_loans(spark, data_dir), "home_ownership"
    )


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of raw and derived features, separately for paid and defaulted loans."""
    loans = load_table(spark, data_dir, "loans")
    return outcome_histograms(loans, fit_cleaning(loans))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the key features and the label."""
    typed_df = cast_model_inputs(_load_resolved_loans(spark, data_dir), KEY_FEATURES)
    return correlation.correlation_table(typed_df, [*KEY_FEATURES, LABEL])


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the key features by absolute correlation with the default label."""
    typed_df = cast_model_inputs(_load_resolved_loans(spark, data_dir), KEY_FEATURES)
    return correlation.correlation_with(typed_df, KEY_FEATURES, LABEL)


def describe_clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each column of the training table."""
    loans = load_table(spark, data_dir, "loans")
    rules = fit_cleaning(loans)
    clean_df = materialize(rules.apply(loans), "clean")
    indicator_stats = profiling.describe_indicators(
        indicator_counts(loans, clean_df, rules), clean_df.count()
    )
    return profiling.describe(
        clean_df, FeatureLayout(rules.numeric_features)
    ).unionByName(indicator_stats)
