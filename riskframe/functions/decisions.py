"""Expressions that build credit decisions and responses from default probabilities and feature attributions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    format_string,
    isnan,
    map_from_entries,
    rint,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from riskframe.functions.columns import lookup

# Inclusive lower probability bounds of the Medium and High tiers.
MEDIUM_RISK_THRESHOLD = 0.15
HIGH_RISK_THRESHOLD = 0.35

# Recommended action for each tier, in ascending order of risk.
TIER_RECOMMENDATIONS = {"Low": "Approve", "Medium": "Review", "High": "Decline"}

N_TOP_FACTORS = 5
REPORTED_DECIMALS = 4


def risk_tier(probability: Column) -> Column:
    return (
        when(probability < MEDIUM_RISK_THRESHOLD, "Low")
        .when(probability < HIGH_RISK_THRESHOLD, "Medium")
        .when(probability.isNotNull(), "High")
    )


def risk_score(probability: Column) -> Column:
    """Return a score from 0 to 100, where higher is safer. Uses half-even rounding."""
    return rint((1 - probability) * 100).cast("int")


def decision_columns(probability: Column) -> dict[str, Column]:
    """Return the score, tier and recommendation. Pass the unrounded probability; nulls propagate."""
    tier = risk_tier(probability)
    return {
        "risk_score": risk_score(probability),
        "risk_tier": tier,
        "recommendation": lookup(tier, TIER_RECOMMENDATIONS),
    }


def reported_decision_columns(probability: Column) -> dict[str, Column]:
    """Return ``decision_columns`` plus the probability rounded for reporting."""
    rounded = F.round(probability, REPORTED_DECIMALS)
    return {"default_probability": rounded, **decision_columns(probability)}


def main_factors(attributions: Column, top_n: int = N_TOP_FACTORS) -> Column:
    """Return the top (feature, contribution) entries by descending absolute contribution.

    Entries missing a feature or contribution are ignored, and ties keep input order. The result is never null.
    """
    valid_entries = F.filter(
        coalesce(attributions, array()),
        lambda entry: entry.feature.isNotNull()
        & entry.contribution.isNotNull()
        & ~isnan(entry.contribution),
    )
    sortable_entries = transform(
        valid_entries,
        lambda entry, position: struct(
            (-F.abs(entry.contribution)).alias("weakness"),
            position.alias("position"),
            entry.alias("entry"),
        ),
    )
    return F.slice(sort_array(sortable_entries), 1, top_n)["entry"]


def round_factors(factors: Column) -> Column:
    """Round each factor's contribution for reporting."""
    return transform(
        factors,
        lambda factor: struct(
            factor.feature.alias("feature"),
            F.round(factor.contribution, REPORTED_DECIMALS).alias("contribution"),
        ),
    )


def format_percent(probability: Column) -> Column:
    """Format a probability as a percentage, e.g. ``31.0%``.

    Rounds before scaling, because floating-point error from scaling could change how a trailing 5 rounds.
    """
    return format_string("%.1f%%", F.round(probability, 3) * 100)


def factor_label(factor: Column) -> Column:
    """Format a factor as a label, e.g. ``dti +0.142``. A zero contribution has no sign."""
    sign = (
        when(factor.contribution > 0, "+")
        .when(factor.contribution < 0, "-")
        .otherwise("")
    )
    return format_string("%s %s%.3f", factor.feature, sign, F.abs(factor.contribution))


def score_response(probability: Column, factors: Column) -> Column:
    """Build the scoring response struct. Factors are deduplicated by feature, keeping the first entry."""
    deduplicated_factors = F.filter(
        factors,
        lambda factor, position: array_position(factors.feature, factor.feature)
        == position + 1,
    )
    return struct(
        probability.alias("default_probability"),
        *(value.alias(name) for name, value in decision_columns(probability).items()),
        map_from_entries(deduplicated_factors).alias("shap_values"),
    )


def response_columns(probability: Column, factors: Column) -> dict[str, Column]:
    """Build the response columns for a new request from its unrounded probability and top factors.

    All columns are null when the probability is null.
    """
    decision_cols = reported_decision_columns(probability)
    rounded_factors = round_factors(factors)
    rounded_probability = decision_cols["default_probability"]
    response = score_response(probability, rounded_factors).withField(
        "default_probability", rounded_probability
    )
    details = {
        "factors": factors["feature"],
        "contributions": rounded_factors["contribution"],
        "response_json": to_json(response),
    }
    return decision_cols | {
        name: when(probability.isNotNull(), value) for name, value in details.items()
    }
