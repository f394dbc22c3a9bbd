"""Queries that explain application decisions with SHAP values, policy citations and narratives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, inline_outer, lit, posexplode, size

from riskframe.operators import policies, tree_scoring
from riskframe.operators.applications import request_applications
from riskframe.operators.predictions import logged_factors
from riskframe.plans import scoring
from riskframe.runtime import scratch_folder
from riskframe.sources.policy_files import read_policies
from riskframe.sources.tables import load_table, table_path
from riskframe.sources.tree_models import (
    BOOSTED,
    FOREST,
    load_tree_model,
    load_tree_models,
)


def _load_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = load_table(spark, data_dir, "score_requests")
    return tree_scoring.repartition_for_shap(request_applications(requests))


def _load_policy_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_policies(spark, table_path(data_dir, "policy_docs"))


def _load_cited_decisions(
    spark: SparkSession, data_dir: str, documents: DataFrame | None
) -> DataFrame:
    decisions = logged_factors(load_table(spark, data_dir, "predictions")).drop(
        "main_factors"
    )
    policy_lookup = policies.policy_manual(
        load_table(spark, data_dir, "policy_keywords"), documents
    )
    return policies.with_policy_citations(decisions, "prediction_id", policy_lookup)


def _build_decision_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.explain(
        load_table(spark, data_dir, "score_requests"),
        load_table(spark, data_dir, "model_trees"),
        load_table(spark, data_dir, "policy_keywords"),
        _load_policy_documents(spark, data_dir),
        scratch_folder(spark, "briefs"),
    )


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact SHAP values for each request's predicted probability from the served forest."""
    forest = load_tree_model(load_table(spark, data_dir, "model_trees"))
    applications = _load_applications(spark, data_dir)
    attributions = inline(tree_scoring.compute_attributions(applications, forest))
    return applications.select(
        "request_id", attributions, lit(forest.base_value).alias("base_value")
    )


def global_shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each served model's features by mean SHAP importance across all requests."""
    models = load_tree_models(
        load_table(spark, data_dir, "model_trees"), [FOREST, BOOSTED]
    )
    return tree_scoring.rank_feature_importance(
        _load_applications(spark, data_dir), models
    )


def top_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five factors by absolute contribution for each logged decision."""
    exploded_factors = logged_factors(
        load_table(spark, data_dir, "predictions")
    ).select("prediction_id", posexplode("main_factors").alias("position", "factor"))
    return exploded_factors.select(
        "prediction_id",
        (col("position") + 1).alias("place"),
        "factor.*",
        (col("factor.contribution") > 0).alias("raises_risk"),
    )


def policy_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy files matching each logged decision, falling back to the general policy."""
    matches = _load_cited_decisions(spark, data_dir, None).select(
        "prediction_id", inline_outer("citations")
    )
    return matches.drop("doc_text").withColumn("is_fallback", col("n_factors") == 0)


def policy_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy text to cite when explaining each logged decision."""
    citations = col("citations")
    return _load_cited_decisions(
        spark, data_dir, _load_policy_documents(spark, data_dir)
    ).select(
        "prediction_id",
        size(citations).alias("n_files"),
        size(policies.missing_policy_files(citations)).alias("n_missing"),
        policies.cited_text(citations).alias("context_text"),
    )


def explain_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a brief for each complete request with the decision, its top factors and matching policies."""
    return _build_decision_briefs(spark, data_dir).drop(
        "factor_values", "policy_text", "application_json", "response_json"
    )


def narrative_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an LLM prompt for each complete request with the application data, score and policy text."""
    return scoring.write_prompts(
        _build_decision_briefs(spark, data_dir), scratch_folder(spark, "prompts")
    )


def decision_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a plain-language narrative for each brief using the LLM set in ``spark.riskframe.languageModel``.

    If it is unset, prompts are still built and the narrative falls back to the templated brief.
    """
    language_model = spark.conf.get("spark.riskframe.languageModel", None)
    output = scratch_folder(spark, "narratives")
    return scoring.write_narratives(
        _build_decision_briefs(spark, data_dir), output, language_model
    )
