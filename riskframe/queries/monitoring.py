"""Queries for monitoring baselines, drift detection, data quality and stress testing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from riskframe.functions.columns import column_or_null
from riskframe.functions.text import parse_month_year
from riskframe.loans import MONITORED_FEATURES, QUALITY_FEATURES
from riskframe.operators import drift, monitoring, stress
from riskframe.operators.cleaning import clean_loans
from riskframe.operators.histograms import feature_histograms
from riskframe.operators.predictions import PROBABILITY, prepare_prediction_log
from riskframe.plans import monitoring as jobs
from riskframe.plans.preparation import preprocess
from riskframe.runtime import scratch_folder
from riskframe.sources.monitor_config import read_feature_spec
from riskframe.sources.tables import load_table, table_path
from riskframe.sources.tree_models import load_tree_model

# Maximum rank error of approximate percentiles, as a fraction of the row count.
RANK_ERROR = 0.001

_ENDPOINT_KEY = "endpoint_id"


def _load_clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_loans(load_table(spark, data_dir, "loans"))


def _load_traffic(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return monitoring.deduplicate_traffic(
        prepare_prediction_log(load_table(spark, data_dir, "predictions")), *columns
    )


def _load_feature_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feature_spec(spark, table_path(data_dir, "monitor_features"))


def _compute_drift(
    spark: SparkSession, data_dir: str, *keys: str, rank_error: float = 0.0
) -> DataFrame:
    baseline = drift.fit_baseline(
        _load_clean_loans(spark, data_dir), rank_error=rank_error
    )
    return drift.feature_drift(
        _load_traffic(spark, data_dir, *keys, *MONITORED_FEATURES), baseline, keys
    )


def build_monitoring_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline statistics for each monitored feature in the training table."""
    return jobs.profile_baseline(
        _load_clean_loans(spark, data_dir), scratch_folder(spark, "baseline")
    )


def baseline_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training histogram of each monitored feature using 40 equal-width bins."""
    return feature_histograms(
        _load_clean_loans(spark, data_dir), MONITORED_FEATURES
    ).drop("density")


def approx_baseline_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate baseline percentiles in a single pass."""
    clean_df = _load_clean_loans(spark, data_dir)
    return drift.estimate_percentiles(
        clean_df, MONITORED_FEATURES, (25, 50, 75, 95, 99), RANK_ERROR
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each monitored feature's drift (PSI) between the training table and scored traffic."""
    predictions = load_table(spark, data_dir, "predictions")
    report = jobs.report_drift(
        _load_clean_loans(spark, data_dir), predictions, scratch_folder(spark, "drift")
    )
    return report.select("feature", "n_baseline", "n_current", "psi", "status")


def approx_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature drift using approximate deciles, which saves passes over a very large baseline."""
    drift_df = _compute_drift(spark, data_dir, rank_error=RANK_ERROR)
    return drift_df.select(
        "feature", "n_baseline", "n_current", "edges", "psi", "status"
    )


def psi_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and traffic counts per decile bin for each monitored feature."""
    return drift.drift_bins(_compute_drift(spark, data_dir))


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all traffic in one row: feature counts by drift status and any features not comparable."""
    return drift.drift_overview(_compute_drift(spark, data_dir)).withColumnRenamed(
        "n_rows", "n_predictions"
    )


def endpoint_drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count features by drift status for each endpoint and report the one with the highest PSI."""
    overview = drift.drift_overview(
        _compute_drift(spark, data_dir, _ENDPOINT_KEY), [_ENDPOINT_KEY]
    )
    return overview.withColumnRenamed("n_rows", "n_predictions").drop("not_compared")


def vintage_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature drift for each issue year against the full training table."""
    clean_df = clean_loans(load_table(spark, data_dir, "loans"), keep=["issue_d"])
    vintage_df = clean_df.withColumn(
        "issue_year", year(parse_month_year(col("issue_d")))
    )
    drift_df = drift.feature_drift(
        vintage_df, drift.fit_baseline(clean_df), ["issue_year"]
    )
    return drift_df.select(
        "issue_year", "feature", "n_current", "psi", "status"
    ).dropna(subset="issue_year")


def categorical_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI of each configured binary feature."""
    features = monitoring.configured_features(_load_feature_spec(spark, data_dir))[
        "categorical"
    ]
    traffic = prepare_prediction_log(load_table(spark, data_dir, "predictions"))
    return monitoring.category_drift(
        _load_clean_loans(spark, data_dir), traffic, features
    )


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for features that breach their configured drift thresholds, ranked by priority."""
    return jobs.alert_on_drift(
        _load_clean_loans(spark, data_dir),
        load_table(spark, data_dir, "predictions"),
        _load_feature_spec(spark, data_dir),
        scratch_folder(spark, "drift-alerts"),
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shift in each endpoint's mean predicted probability since its first week."""
    return monitoring.probability_shift(
        _load_traffic(spark, data_dir, _ENDPOINT_KEY, "score_day", PROBABILITY)
    )


def null_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each key feature in each endpoint's requests."""
    return monitoring.null_rates(
        _load_traffic(spark, data_dir, _ENDPOINT_KEY, *QUALITY_FEATURES),
        [_ENDPOINT_KEY],
    )


def monitor_and_trigger_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's alerts from all monitoring channels, with its retraining decision."""
    output_dir = scratch_folder(spark, "monitor")
    jobs.freeze_bins(_load_clean_loans(spark, data_dir), output_dir)
    return jobs.monitor(
        load_table(spark, data_dir, "predictions"), frozen=output_dir, output=output_dir
    )


def stress_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the medium stress scenario to the training table and return original and stressed values."""
    output_dir = scratch_folder(spark, "stress")
    return jobs.stress_book(
        preprocess(load_table(spark, data_dir, "loans"), output_dir).table, output_dir
    )


def stress_scenario_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature drift under the low, medium and high stress scenarios."""
    clean_df = _load_clean_loans(spark, data_dir)
    features_df = clean_df.select(
        "id", *(name for name in MONITORED_FEATURES if name in clean_df.columns)
    )
    stressed_df = stress.expand_scenarios(features_df, MONITORED_FEATURES)
    drift_df = drift.feature_drift(
        stressed_df, drift.fit_baseline(features_df), ["scenario"]
    )
    return drift_df.select("scenario", "feature", "psi", "status")


def stress_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean loan's probability and risk tier before and after the medium stress scenario."""
    forest = load_tree_model(load_table(spark, data_dir, "model_trees"))
    scenario = stress.SCENARIOS["medium"]
    scored_df = stress.add_stress_scores(
        stress.with_stressed_features(_load_clean_loans(spark, data_dir), scenario),
        forest,
    )
    stressed_cols = [
        column_or_null(scored_df, name).alias(name)
        for name in map(stress.stressed_name, scenario)
    ]
    return scored_df.select(
        "id",
        "probability",
        "risk_tier",
        *stressed_cols,
        "stressed_probability",
        "stressed_tier"
    )
