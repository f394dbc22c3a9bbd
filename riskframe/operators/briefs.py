"""Decision briefs for loan officers: the score, its main factors and the applicable policies."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    lower,
    substring_index,
    transform,
    when,
)

from riskframe.functions.columns import nested_literal, lookup, matching_names
from riskframe.functions.decisions import response_columns, factor_label, format_percent
from riskframe.functions.underwriting import BLOCKING_ACTIONS
from riskframe.loans import AS_OF
from riskframe.operators.applications import (
    build_application_features,
    submitted_fields_json,
)
from riskframe.operators.encoding import feature_array
from riskframe.operators.policies import (
    missing_policy_files,
    cited_text,
    policy_checks,
    with_policy_citations,
)
from riskframe.operators.tree_scoring import repartition_for_shap, with_main_factors
from riskframe.sources.tree_models import TreeModel

# The sections of a brief, in order.
HEADINGS = (
    "Decision Summary",
    "Key Risk Factors",
    "Policy References",
    "Recommended Next Steps",
)

_FIRST_STEPS = {
    "Approve": "Prepare the offer, subject to any point below.",
    "Review": "Have an underwriter weigh the factors above before an offer is made.",
    "Decline": "Tell the applicant the main reasons, taken from the factors that raise risk.",
}


def _policy_steps() -> Column:
    """Return the next steps required by policy. Expects one result column per policy rule."""
    debt_action, size_action, utilization_action, derogatory_action, score_action = (
        col(rule).policy_action
        for rule in ("debt", "loan_size", "utilization", "derogatory", "credit_score")
    )
    rate_check = col("rate")
    needs_income_proof = (
        col("verification").escalate
        | rate_check.needs_income_check
        | (size_action == "verify_income")
        | (score_action == "require_strong_income")
    )
    return matching_names(
        {
            "Debt is too high for the income unless something offsets it.": debt_action.isin(
                *BLOCKING_ACTIONS
            ),
            "Credit lines are too heavily used unless something offsets it.": utilization_action.isin(
                *BLOCKING_ACTIONS
            ),
            "The loan is too large on top of the existing debt.": size_action.isin(
                *BLOCKING_ACTIONS
            ),
            "The credit score is below what policy accepts.": score_action.isin(
                *BLOCKING_ACTIONS
            ),
            "Send the file to a senior underwriter.": lit("senior_review").isin(
                debt_action, size_action, derogatory_action
            ),
            "Obtain stronger proof of income.": needs_income_proof,
            "Ask why so much revolving credit is in use.": utilization_action
            == "request_explanation",
            "Record the circumstances of the derogatory mark.": derogatory_action
            == "document",
            "Check the pricing: the rate does not fit the grade.": rate_check.rate_fit
            != "within",
            "Have the applicant acknowledge the total cost.": rate_check.needs_cost_notice,
        }
    )


def _format_bullets(items: Column) -> Column:
    return array_join(transform(items, lambda item: concat(lit("- "), item)), "\n")


def _format_factor_line(factor: Column) -> Column:
    effect = (
        when(factor.contribution > 0, "raises risk")
        .when(factor.contribution < 0, "lowers risk")
        .otherwise("no effect")
    )
    return concat_ws(": ", factor_label(factor), effect)


def _format_policy_line(cited: Column) -> Column:
    title = coalesce(substring_index(cited.doc_text, "\n", 1), lit("not in the manual"))
    return concat_ws(": ", cited.file_name, title)


def _format_brief() -> Column:
    summary = format_string(
        "%s. The probability of default is %.4f (%s), which is %s risk and scores %d out of 100.",
        "recommendation",
        "default_probability",
        format_percent(col("default_probability")),
        lower("risk_tier"),
        "risk_score",
    )
    steps = array_prepend(_policy_steps(), lookup(col("recommendation"), _FIRST_STEPS))
    bodies = (
        summary,
        _format_bullets(transform("main_factors", _format_factor_line)),
        _format_bullets(transform("citations", _format_policy_line)),
        _format_bullets(steps),
    )
    sections = (
        concat(lit(f"### {title}\n"), body) for title, body in zip(HEADINGS, bodies)
    )
    return concat_ws("\n\n", *sections)


def build_decision_briefs(
    requests_df: DataFrame, model: TreeModel, manual_df: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Score each parsed request and build its brief, with feature attributions and cited policy text."""
    # Run policy checks first so they see the submitted fields rather than the scorer's defaults.
    checked_df = requests_df.withColumns(
        {**policy_checks(), "application_json": submitted_fields_json()}
    )
    scored_df = with_main_factors(
        build_application_features(repartition_for_shap(checked_df), as_of), model
    )
    decisions_df = scored_df.withColumns(
        response_columns(col("probability"), col("main_factors"))
    )
    names = nested_literal(model.features, "array<string>")
    values = feature_array(decisions_df, model.features)
    factor_values = transform(
        "factors", lambda name: values[array_position(names, name) - 1]
    )
    risk_raising_factors = F.filter(
        "main_factors", lambda factor: factor.contribution > 0
    )
    citations = col("citations")
    return with_policy_citations(decisions_df, "request_id", manual_df).select(
        "request_id",
        "default_probability",
        "recommendation",
        "factors",
        factor_values.alias("factor_values"),
        risk_raising_factors["feature"].alias("risk_raising"),
        citations["file_name"].alias("policy_files"),
        missing_policy_files(citations).alias("missing_files"),
        _format_brief().alias("brief"),
        cited_text(citations).alias("policy_text"),
        "application_json",
        "response_json",
    )
