"""Feature layout and encoding, shared by training and scoring to prevent training-serving skew."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    posexplode,
    when,
)

from riskframe.functions.columns import (
    column,
    column_or_null,
    nested_literal,
    lookup,
    matching_names,
    nan_to_null,
)
from riskframe.loans import (
    CATEGORIES,
    DERIVED_FEATURES,
    LABEL,
    NUMERIC_FIELDS,
    SERVING_LEVELS,
    SPLIT,
)
from riskframe.operators.cleaning import (
    CleaningRules,
    filter_resolved_loans,
    cast_model_inputs,
)
from riskframe.operators.ranking import with_row_number
from riskframe.runtime import collect_at_most

# Default cardinality limit for the training table, where each category level becomes a column.
MAX_LEVELS = 10_000

_FEATURE_TAG = "feature"


def indicator_name(category: str, level: str) -> str:
    return f"{category}_{level}"


def _get_feature_column_map(df: DataFrame) -> dict[str, str]:
    """Map each feature name to its column name."""
    return {
        field.metadata.get(_FEATURE_TAG, field.name): field.name for field in df.schema
    }


def model_features(
    df: DataFrame, features: Sequence[str], absent: float | None = None
) -> list[Column]:
    """Return one column per feature, from either encoded data or raw categorical string columns."""
    column_map = _get_feature_column_map(df)

    def resolve_feature(name: str) -> Column:
        if name in column_map:
            return column(column_map[name])
        for category in CATEGORIES:
            if name.startswith(prefix := indicator_name(category, "")):
                level = column_or_null(df, category, "string")
                return level.eqNullSafe(name.removeprefix(prefix)).cast("int")
        return lit(absent).cast("double")

    return [resolve_feature(name) for name in features]


def feature_array(
    df: DataFrame, features: Sequence[str], absent: float | None = None
) -> Column:
    """Return ``model_features`` as a single array of doubles."""
    return array(*model_features(df, features, absent)).cast("array<double>")


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features into (series, value) rows so that one aggregation covers all of them.

    ``series`` is the feature's index in ``features``, which is cheaper to group by than its name.
    Missing features produce nulls.
    """
    long_df = df.select(
        *keep, posexplode(feature_array(df, features)).alias("series", "value")
    )
    return long_df.withColumn("value", nan_to_null(col("value")))


def feature_name(features: Sequence[str], series: Column) -> Column:
    """Map a ``series`` index from ``unpivot_features`` back to its ``feature`` name."""
    return nested_literal(list(features), "array<string>")[series].alias("feature")


def indicator_list(df: DataFrame, indicators: Sequence[str]) -> Column:
    """Return the sorted names of the ``indicators`` that equal 1 in each row."""
    names = sorted(indicators)
    return matching_names(
        {name: flag == 1 for name, flag in zip(names, model_features(df, names))}
    )


@dataclass(frozen=True)
class FeatureLayout:
    """A model's ordered feature names: numeric, derived, then one-hot indicators."""

    names: tuple[str, ...]

    @classmethod
    def of_table(cls, df: DataFrame) -> "FeatureLayout":
        """Infer the layout of an encoded training table from all columns except id, label and split."""
        return cls(
            tuple(
                name
                for name in _get_feature_column_map(df)
                if name not in ("id", LABEL, SPLIT)
            )
        )

    @property
    def indicators(self) -> tuple[str, ...]:
        prefixes = tuple(indicator_name(category, "") for category in CATEGORIES)
        return tuple(name for name in self.names if name.startswith(prefixes))

    @cached_property
    def column_names(self) -> tuple[str, ...]:
        """A unique column name for each feature.

        Spark column names are case-insensitive, so the second of ``..._RENT`` and ``..._rent`` gets a suffix.
        """
        used_names: dict[str, str] = {}
        for name in self.names:
            candidate, suffix = name, 1
            while candidate.lower() in used_names:
                suffix += 1
                candidate = f"{name}__{suffix}"
            used_names[candidate.lower()] = candidate
        return tuple(used_names.values())

    def encode(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select ``keep`` and one column per feature, storing the exact feature name in column metadata."""
        values = model_features(df, self.names)
        feature_cols = [
            value.alias(column_name, metadata={_FEATURE_TAG: name})
            for value, name, column_name in zip(values, self.names, self.column_names)
        ]
        return df.select(*keep, *feature_cols)


SERVING_INDICATORS = tuple(
    indicator_name(category, level)
    for category, levels in SERVING_LEVELS.items()
    for level in levels
)
SERVING_LAYOUT = FeatureLayout(
    (*NUMERIC_FIELDS, *DERIVED_FEATURES, *SERVING_INDICATORS)
)


def _count_levels(df: DataFrame) -> DataFrame:
    categories_df = df.select(
        *(column_or_null(df, name, "string").alias(name) for name in CATEGORIES)
    )
    levels_df = categories_df.unpivot([], list(CATEGORIES), "category", "level_name")
    return (
        levels_df.dropna()
        .groupBy("category", "level_name")
        .agg(count("*").alias("n_loans"))
    )


def level_counts(loans_df: DataFrame) -> DataFrame:
    """Count resolved loans per category and level."""
    return _count_levels(cast_model_inputs(filter_resolved_loans(loans_df), CATEGORIES))


def vocabulary(loans_df: DataFrame) -> DataFrame:
    """Return each category's levels, indexed from 0. Every level except level 0 has an indicator."""
    ranked_df = with_row_number(
        level_counts(loans_df), ["level_name"], keys=["category"]
    )
    name = concat_ws("_", "category", "level_name")
    return ranked_df.select(
        "category",
        "level_name",
        (col("place") - 1).alias("level_no"),
        when(col("place") > 1, name).alias("indicator_name"),
        "n_loans",
    )


def collect_category_levels(
    loans_df: DataFrame, max_levels: int = MAX_LEVELS
) -> list[tuple[str, str]]:
    """Collect the distinct (category, level) pairs of resolved loans. Raise if they exceed ``max_levels``."""
    error_context = "category levels; clean the categories or raise max_levels"
    return [
        tuple(row)
        for row in collect_at_most(
            level_counts(loans_df).drop("n_loans"), max_levels, error_context
        )
    ]


def indicator_counts(
    loans_df: DataFrame, clean_df: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Count the ``clean_df`` rows where each indicator from ``loans_df`` is 1. No level limit applies."""
    join_keys = ["category", "level_name"]
    base_level = lookup(
        col("category"), {name: rules.base_levels[name] for name in rules.categories}
    )
    indicators_df = (
        level_counts(loans_df).where(col("level_name") != base_level).select(*join_keys)
    )
    return indicators_df.join(_count_levels(clean_df), join_keys, "left").select(
        concat_ws("_", *join_keys).alias("column_name"),
        coalesce("n_loans", lit(0)).alias("n_ones"),
    )


def fit_layout(
    levels: Sequence[tuple[str, str]], rules: CleaningRules
) -> FeatureLayout:
    """Build the feature layout from the observed category levels and the cleaning rules."""
    indicators = [
        indicator_name(category, level)
        for category, level in sorted(levels)
        if category in rules.categories and level != rules.base_levels[category]
    ]
    return FeatureLayout((*rules.numeric_features, *indicators))
