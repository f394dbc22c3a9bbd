"""Compute scores and Shapley values for a served tree model.

Moderately sized models are scored with a native Spark expression. For larger models, and for Shapley values
(which Spark does not provide), the model is broadcast and only its features are sent to Python, as Arrow
batches. Scoring needs no shuffle, so the same code works for batch and streaming queries.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    broadcast,
    col,
    concat,
    count,
    exp,
    posexplode,
    row_number,
    try_divide,
)

from riskframe.functions import tree_expression, tree_math
from riskframe.functions.columns import with_columns_no_pushdown, nested_literal
from riskframe.functions.decisions import TIER_RECOMMENDATIONS, main_factors, risk_tier
from riskframe.operators.encoding import feature_array, model_features
from riskframe.runtime import (
    target_parallelism,
    session_settings,
    create_local_dataframe,
)
from riskframe.sources.tree_models import TreeModel

# Serialize tree_math with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(tree_math)

# Row and value limits for a large batch, which cap it at 32 MB of feature data.
_LARGE_BATCH_ROWS = 1 << 16
_LARGE_BATCH_VALUES = 1 << 22


def _apply_arrow_batches[T](
    spark: SparkSession,
    inputs: Column,
    width: int,
    trees: T,
    compute: Callable[[T, np.ndarray], np.ndarray],
) -> Column:
    """Build an array column from ``compute(trees, batch)``, which returns a matrix with one column per application."""
    broadcast_trees = spark.sparkContext.broadcast(trees)

    @arrow_udf("array<double>")
    def apply_trees(features: pa.Array) -> pa.Array:
        values = (
            features.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(features), width)
        )
        results = compute(broadcast_trees.value, np.ascontiguousarray(values.T))
        offsets = np.arange(len(features) + 1, dtype=np.int32) * len(results)
        return pa.ListArray.from_arrays(offsets, results.T.ravel())

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a pushed-down filter.
    return apply_trees.asNondeterministic()(inputs)


def staged_leaf_sums(
    spark: SparkSession, inputs: Column, model: TreeModel, stages: Sequence[int]
) -> Column:
    """Compute the result of ``predict_staged_outputs`` from an array column of ``model.features``."""

    def compute_leaf_sums(ensemble: dict, batch: np.ndarray) -> np.ndarray:
        total, sums = np.zeros(batch.shape[1]), []
        for n_trees, leaf_values in enumerate(
            tree_math.leaf_values_by_tree(ensemble, batch), start=1
        ):
            total = total + leaf_values
            if n_trees in stages:
                sums.append(total)
        return np.array(sums)

    return _apply_arrow_batches(
        spark,
        inputs,
        len(model.features),
        tree_math.build_ensemble(model.trees),
        compute_leaf_sums,
    )


def predict_staged_outputs(
    rows: DataFrame, model: TreeModel, stages: Sequence[int]
) -> Column:
    """Return the sum of leaf values over the first n trees for each n in ``stages``, which must be ascending."""
    return staged_leaf_sums(
        rows.sparkSession, feature_array(rows, model.features), model, stages
    )


def _leaf_sum_to_probability(leaf_sum: Column, model: TreeModel) -> Column:
    raw_score = leaf_sum / model.divisor
    return 1 / (1 + exp(-raw_score)) if model.is_boosted else raw_score


def predict_probability_from_array(
    spark: SparkSession, inputs: Column, model: TreeModel
) -> Column:
    """Predict the probability from an array column of ``model.features``, using an Arrow UDF."""
    return _leaf_sum_to_probability(
        staged_leaf_sums(spark, inputs, model, [len(model.trees)])[0], model
    )


def predict_probability_batched(rows: DataFrame, model: TreeModel) -> Column:
    """Predict the probability with an Arrow UDF. Use for large models, or when rows are sent to Python anyway."""
    return predict_probability_from_array(
        rows.sparkSession, feature_array(rows, model.features), model
    )


def with_probability(
    rows: DataFrame, model: TreeModel, output_col: str = "probability"
) -> DataFrame:
    """Add the unrounded probability of default. Native and Arrow scoring give bit-identical results."""
    if not tree_expression.fits_expression_limits(model.trees):
        return rows.withColumn(output_col, predict_probability_batched(rows, model))
    features = model_features(rows, model.features)
    inputs = {f"_input_{i}": value.cast("double") for i, value in enumerate(features)}
    leaf_sums_df = rows.withColumns(inputs).withColumn(
        output_col, tree_expression.sum_leaf_values(model.trees, list(inputs))
    )
    return with_columns_no_pushdown(
        leaf_sums_df.drop(*inputs),
        {output_col: _leaf_sum_to_probability(col(output_col), model)},
    )


def _with_model_probabilities(
    rows: DataFrame, models: Sequence[TreeModel]
) -> DataFrame:
    for model in models:
        rows = with_probability(rows, model, model.name)
    return rows


def contributions(rows: DataFrame, model: TreeModel) -> Column:
    """Compute exact Shapley values in ``model.features`` order. Values for boosted models are in log-odds."""
    if (
        min(len(model.features), max(tree["depth"] for tree in model.trees))
        > tree_math.MAX_PATH_FEATURES
    ):
        raise ValueError(f"Model {model.name!r} is too deep to explain")
    divisor, table_cache = model.divisor, {}

    def compute_shap(trees: Sequence[dict], batch: np.ndarray) -> np.ndarray:
        totals = np.zeros_like(batch)
        for tree in trees:
            tree_math.add_shapley_values(tree, batch, totals, table_cache)
        return totals / divisor

    return _apply_arrow_batches(
        rows.sparkSession,
        feature_array(rows, model.features),
        len(model.features),
        model.trees,
        compute_shap,
    )


def compute_attributions(rows: DataFrame, model: TreeModel) -> Column:
    """Return ``contributions`` as an array of (feature, contribution) structs, in feature name order."""
    feature_names = nested_literal(model.features, "array<string>").alias("feature")
    return arrays_zip(feature_names, contributions(rows, model).alias("contribution"))


def with_main_factors(rows: DataFrame, model: TreeModel) -> DataFrame:
    """Add the unrounded ``probability`` and ``main_factors`` in a single round trip to Python."""
    score_cols = {
        "probability": predict_probability_batched(rows, model),
        "main_factors": main_factors(compute_attributions(rows, model)),
    }
    return rows.withColumns(score_cols)


def repartition_for_shap(rows: DataFrame) -> DataFrame:
    """Repartition to use every core. Size-based partitioning gives too few partitions for this CPU-heavy work."""
    return rows.repartition(target_parallelism(rows.sparkSession))


@contextmanager
def in_large_batches(
    rows: DataFrame, most_rows: int, model: TreeModel
) -> Iterator[DataFrame]:
    """Yield ``rows`` repartitioned into the fewest bounded-size Arrow batches that still use all cores.

    The batch size applies only to actions run inside the ``with`` block. Large batches help because deep
    trees have too many lookup tables to cache, so the tables are recomputed for every batch.
    """
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    batch_size = min(
        _LARGE_BATCH_ROWS, ceil(_LARGE_BATCH_VALUES / max(len(model.features), 1))
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)}
    ):
        yield rows.repartition(n_cores * max(ceil(most_rows / batch_size / n_cores), 1))


def score_with_models(
    rows: DataFrame, models: Sequence[TreeModel], id_cols: Sequence[str]
) -> DataFrame:
    """Return one (model_name, probability) row per input row and model, in a single pass over ``rows``."""
    scored_df = _with_model_probabilities(rows, models)
    return scored_df.unpivot(
        list(id_cols), [model.name for model in models], "model_name", "probability"
    )


def tier_migration(
    rows: DataFrame, champion: TreeModel, challenger: TreeModel
) -> DataFrame:
    """Count applications by champion and challenger risk tier. All nine tier pairs are always included."""
    model_names = [champion.name, challenger.name]
    tier_cols = [f"{name}_tier" for name in model_names]
    scored_df = _with_model_probabilities(rows, [champion, challenger])
    counts_df = scored_df.groupBy(
        *(risk_tier(col(name)).alias(key) for name, key in zip(model_names, tier_cols))
    ).agg(
        count("*").alias("n_requests"),
        *(avg(name).alias(f"mean_{name}") for name in model_names),
    )
    tier_pairs_df = create_local_dataframe(
        rows.sparkSession,
        [
            (from_tier, to_tier)
            for from_tier in TIER_RECOMMENDATIONS
            for to_tier in TIER_RECOMMENDATIONS
        ],
        ", ".join(f"{key} string" for key in tier_cols),
    )
    return tier_pairs_df.join(broadcast(counts_df), tier_cols, "left").fillna(
        0, ["n_requests"]
    )


def rank_feature_importance(rows: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Rank each model's features by their mean absolute contribution over ``rows``."""
    feature_entries = [
        {"model_name": m.name, "feature": feature}
        for m in models
        for feature in m.features
    ]
    entry = nested_literal(
        feature_entries, "array<struct<model_name: string, feature: string>>"
    )[col("position")]
    shap_values = concat(*(contributions(rows, model) for model in models))
    importance = col("mean_abs_contribution")
    model_window = Window.partitionBy("model_name")
    return (
        rows.select(posexplode(shap_values).alias("position", "value"))
        .groupBy("position")
        .agg(avg(F.abs("value")).alias("mean_abs_contribution"))
        .select(
            entry.model_name.alias("model_name"),
            entry.feature.alias("feature"),
            importance,
        )
        .withColumn(
            "impact_share", try_divide(importance, F.sum(importance).over(model_window))
        )
        .withColumn(
            "place",
            row_number().over(model_window.orderBy(importance.desc(), "feature")),
        )
    )
