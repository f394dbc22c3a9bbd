"""Stress test the loan portfolio by applying adverse shocks to borrower features."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from math import tau
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    greatest,
    inline,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from riskframe.functions.columns import column_or_null
from riskframe.functions.decisions import risk_tier
from riskframe.operators.sampling import DEFAULT_SEED, DRAW, with_draws
from riskframe.operators.tree_scoring import with_probability
from riskframe.sources.tree_models import TreeModel


class Shock(NamedTuple):
    """Gaussian noise with mean ``shift`` and a standard deviation of (``scale`` - 1) times that of the feature."""

    shift: float
    scale: float


Scenario = Mapping[str, Shock]

# The standard scenarios, by severity.
SCENARIOS: dict[str, Scenario] = {
    "low": {
        "dti": Shock(2, 1.1),
        "int_rate": Shock(1, 1.05),
        "loan_amnt": Shock(500, 1.0),
        "revol_util": Shock(3, 1.05),
    },
    "medium": {
        "dti": Shock(5, 1.3),
        "int_rate": Shock(2.5, 1.2),
        "loan_amnt": Shock(2000, 1.1),
        "revol_util": Shock(8, 1.2),
        "annual_inc": Shock(-5000, 1.1),
        "loan_to_income": Shock(0.05, 1.2),
    },
    "high": {
        "dti": Shock(10, 1.6),
        "int_rate": Shock(4, 1.4),
        "loan_amnt": Shock(5000, 1.3),
        "revol_util": Shock(15, 1.5),
        "annual_inc": Shock(-10000, 1.3),
        "loan_to_income": Shock(0.10, 1.4),
        "credit_utilization": Shock(0.10, 1.4),
        "payment_to_income": Shock(0.05, 1.3),
    },
}

# Lower bounds on stressed feature values, applied in every scenario.
FLOORS = {
    "dti": 0.0,
    "revol_util": 0.0,
    "credit_utilization": 0.0,
    "annual_inc": 1000.0,
}

_PREFIX = "stressed_"


def stressed_name(feature: str) -> str:
    return _PREFIX + feature


def stressed_features(stressed_df: DataFrame) -> list[str]:
    """Return the names of the features shocked by ``with_stressed_features``."""
    return [
        name.removeprefix(_PREFIX)
        for name in stressed_df.columns
        if name.startswith(_PREFIX)
    ]


def _standard_normal(feature: str) -> Column:
    """Apply the Box-Muller transform to hashes of the row's draw, so noise is deterministic across task retries."""
    u1, u2 = (
        (shiftrightunsigned(xxhash64(DRAW, lit(f"{feature}/{i}")), 12) + 0.5) / 2.0**52
        for i in (1, 2)
    )
    return sqrt(-2 * log(u1)) * cos(tau * u2)


def _noise_column_name(feature: str) -> str:
    return f"_noise_{feature}"


def _with_noise(df: DataFrame, features: Sequence[str], seed: int) -> DataFrame:
    noise_cols = {_noise_column_name(name): _standard_normal(name) for name in features}
    return with_draws(df, seed, "stress").withColumns(noise_cols).drop(DRAW)


def _compute_stddevs(df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Compute standard deviations to 10 significant digits, since trailing digits depend on summation order."""
    present_features = [name for name in features if name in df.columns]
    _, *stddevs = df.agg(count("*"), *map(stddev_samp, present_features)).first()
    return {
        name: float(f"{stddev or 0:.10g}")
        for name, stddev in zip(present_features, stddevs)
    }


def _apply_shock(feature: str, shock: Shock, stddev: float) -> Column:
    value = (
        col(feature)
        + shock.shift
        + (shock.scale - 1) * stddev * col(_noise_column_name(feature))
    )
    if feature in FLOORS:
        return when(col(feature).isNotNull(), greatest(value, lit(FLOORS[feature])))
    return value


def with_stressed_features(
    df: DataFrame, scenario: Scenario, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``stressed_<feature>`` column for each scenario feature present in ``df``.

    Noise is independent per row and feature. Ratio features are shocked directly rather than recomputed.
    """
    noise_df = _with_noise(df, list(scenario), seed)
    stressed_cols = {
        stressed_name(name): _apply_shock(name, scenario[name], stddev)
        for name, stddev in _compute_stddevs(df, list(scenario)).items()
    }
    return noise_df.withColumns(stressed_cols).drop(*map(_noise_column_name, scenario))


def expand_scenarios(
    df: DataFrame,
    features: Sequence[str],
    scenarios: Mapping[str, Scenario] = SCENARIOS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row of ``features`` per input row and ``scenario``, to compare scenarios in a single pass."""
    noise_df = _with_noise(df, features, seed)
    stddevs = _compute_stddevs(df, features)

    def build_scenario_struct(scenario_name: str, shocks: Scenario) -> Column:
        values = (
            (
                _apply_shock(name, shocks[name], stddev)
                if name in shocks
                else col(name)
            ).alias(name)
            for name, stddev in stddevs.items()
        )
        return struct(lit(scenario_name).alias("scenario"), *values)

    return noise_df.select(
        inline(array(*(build_scenario_struct(*entry) for entry in scenarios.items())))
    )


def replace_with_stressed_values(stressed_df: DataFrame) -> DataFrame:
    """Replace the original feature values with the stressed ones added by ``with_stressed_features``."""
    features = stressed_features(stressed_df)
    replaced_df = stressed_df.withColumns(
        {name: col(stressed_name(name)) for name in features}
    )
    return replaced_df.drop(*map(stressed_name, features))


def stress_changes(
    stressed_df: DataFrame, key: str, features: Sequence[str]
) -> DataFrame:
    """Unpivot ``with_stressed_features`` output to (feature, original, stressed) rows. Missing columns become null."""
    changes = (
        struct(
            lit(name).alias("feature"),
            column_or_null(stressed_df, name).alias("original"),
            column_or_null(stressed_df, stressed_name(name)).alias("stressed"),
        )
        for name in features
    )
    return stressed_df.select(key, inline(array(*changes)))


def add_stress_scores(stressed_df: DataFrame, model: TreeModel) -> DataFrame:
    """Add each loan's default probability and risk tier under both baseline and stressed conditions."""
    shocked_features = stressed_features(stressed_df)
    input_cols = tuple(
        stressed_name(name) if name in shocked_features else name
        for name in model.features
    )
    baseline_df = with_probability(stressed_df, model)
    return with_probability(
        baseline_df, replace(model, features=input_cols), "stressed_probability"
    ).withColumns(
        {
            "risk_tier": risk_tier(col("probability")),
            "stressed_tier": risk_tier(col("stressed_probability")),
        }
    )
