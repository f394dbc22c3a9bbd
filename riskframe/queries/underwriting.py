"""Queries that apply underwriting policy rules to scored applications."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.policies import policy_findings, review_recommendations
from riskframe.operators.predictions import prepare_prediction_log
from riskframe.sources.tables import load_table


def _load_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_prediction_log(load_table(spark, data_dir, "predictions"))


def policy_dti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's debt-to-income band and required policy action."""
    return policy_findings(_load_traffic(spark, data_dir), "debt")


def policy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the interest rate is within the grade's range and whether it needs extra documentation."""
    return policy_findings(_load_traffic(spark, data_dir), "rate")


def policy_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's revolving utilization band and required policy action."""
    return policy_findings(_load_traffic(spark, data_dir), "utilization")


def policy_lti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the requested loan amount against income and existing debt."""
    return policy_findings(_load_traffic(spark, data_dir), "loan_size")


def policy_derogatory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's derogatory mark count and required level of review."""
    return policy_findings(_load_traffic(spark, data_dir), "derogatory")


def policy_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required income verification level and whether the actual level is below it."""
    return policy_findings(_load_traffic(spark, data_dir), "verification")


def policy_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grade implied by the credit score and the corresponding policy action."""
    return policy_findings(_load_traffic(spark, data_dir), "credit_score")


def underwriting_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applications that policy would block or escalate, by endpoint and model recommendation."""
    return review_recommendations(_load_traffic(spark, data_dir))
