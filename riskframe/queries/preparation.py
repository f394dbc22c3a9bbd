"""Queries for cleaning, encoding, sampling and weighting loan data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.functions.columns import column_or_null, lookup
from riskframe.functions.features import default_label
from riskframe.loans import (
    LOAN_NUMERIC_FIELDS,
    DERIVED_FEATURES,
    LABEL,
    REQUIRED_FIELDS,
)
from riskframe.operators import cleaning, sampling
from riskframe.operators.encoding import indicator_list
from riskframe.operators.profiling import default_rates
from riskframe.plans import preparation
from riskframe.runtime import scratch_folder
from riskframe.sources.tables import load_table

MONITORING_SAMPLE_SIZE = 5_000


def _load_resolved_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_resolved_loans(load_table(spark, data_dir, "loans"))


def preprocess_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table with a fixed schema: dropped columns are null and indicators are an array."""
    loans = load_table(spark, data_dir, "loans")
    prepared = preparation.preprocess(loans, scratch_folder(spark, "preprocess"))
    training_df = prepared.table
    features = [
        column_or_null(
            training_df, name, "int" if name == "has_derog" else "double"
        ).alias(name)
        for name in (*LOAN_NUMERIC_FIELDS, *DERIVED_FEATURES)
    ]
    indicators = indicator_list(training_df, prepared.layout.indicators)
    return training_df.select("id", LABEL, *features, indicators.alias("indicators"))


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build parsed and derived features for all loans, including open and incomplete ones."""
    return cleaning.build_loan_features(load_table(spark, data_dir, "loans")).select(
        "id",
        default_label(col("loan_status")).alias(LABEL),
        "int_rate",
        "revol_util",
        "term",
        *DERIVED_FEATURES,
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the levels of each categorical column and their indicator column names."""
    loans = load_table(spark, data_dir, "loans")
    return preparation.save_vocabulary(loans, scratch_folder(spark, "vocabulary"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of loans removed by each cleaning filter and the resulting default rate."""
    loans = load_table(spark, data_dir, "loans")
    rules = cleaning.fit_cleaning(loans)
    return cleaning.row_funnel(rules, rules.apply(loans))


def column_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cleaning action and null rate for each loan column."""
    rules = cleaning.fit_cleaning(load_table(spark, data_dir, "loans"), audit=True)
    return cleaning.build_column_cleaning_report(spark, rules)


def monitoring_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of clean loans for a lightweight monitoring baseline."""
    clean_df = cleaning.clean_loans(load_table(spark, data_dir, "loans"))
    output_cols = [
        column_or_null(clean_df, name).alias(name) for name in REQUIRED_FIELDS
    ]
    return sampling.sample_rows(
        clean_df.select("id", LABEL, *output_cols), MONITORING_SAMPLE_SIZE
    )


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact 10% sample of resolved loans, stratified by status."""
    loans = _load_resolved_loans(spark, data_dir).select(
        "id", "loan_status", "grade", "loan_amnt"
    )
    sample_df = sampling.sample_strata(loans, "loan_status", fraction=0.1)
    return sample_df.select("id", "loan_status", "stratum_rows", "grade", "loan_amnt")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split resolved loans 80/20 into train and test sets, stratified by the default label."""
    loans = load_table(spark, data_dir, "loans")
    split_df, test_sizes = preparation.split_loans(
        loans, scratch_folder(spark, "split")
    )
    class_test_size = lookup(col(LABEL), test_sizes).cast("bigint")
    return split_df.select(
        "id", LABEL, sampling.SPLIT, class_test_size.alias("class_test_rows")
    )


def split_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and default rate of the stored train and test sets to verify stratification."""
    split_df, _ = preparation.split_loans(
        load_table(spark, data_dir, "loans"), scratch_folder(spark, "split")
    )
    return default_rates(split_df, sampling.SPLIT)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced and positive-class weights for each resolved loan to offset class imbalance."""
    labelled_df = _load_resolved_loans(spark, data_dir)
    class_counts = sampling.class_sizes(labelled_df)
    return labelled_df.select(
        "id",
        LABEL,
        sampling.balanced_weight(class_counts).alias("balanced_weight"),
        sampling.positive_weight(class_counts).alias("positive_weight"),
    )


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the minority class of resolved loans until both classes are the same size."""
    balanced_df = sampling.balance(
        _load_resolved_loans(spark, data_dir).select("id", LABEL)
    )
    return balanced_df.withColumn(sampling.COPY_NO, col(sampling.COPY_NO).cast("int"))
