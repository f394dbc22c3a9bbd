"""Export a saved MLlib forest or boosted model to the tree table used for serving and explanations."""

import posixpath
from collections.abc import Sequence
from functools import reduce
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    when,
)

from riskframe.functions.columns import nested_literal
from riskframe.loans import LABEL
from riskframe.operators.metrics import model_quality
from riskframe.operators.tree_scoring import predict_staged_outputs
from riskframe.sources.files import glob_paths
from riskframe.sources.tree_models import BOOSTED, FOREST, TreeModel

if TYPE_CHECKING:
    from riskframe.models.risk_model import RiskModel

STAGES_FOLDER = "mllib"


def _read_saved_nodes(
    spark: SparkSession, model: "RiskModel", model_path: str
) -> DataFrame:
    """Read MLlib's (treeID, nodeData) rows, offsetting tree IDs to be consecutive across pipeline stages."""
    stages_path = posixpath.join(model_path, STAGES_FOLDER, "stages")
    stage_dfs, tree_id_offset = [], 0
    for stage in model.fitted.stages:
        [data_path] = glob_paths(
            spark, posixpath.join(stages_path, f"*_{stage.uid}", "data")
        )
        stage_dfs.append(
            spark.read.parquet(data_path).withColumn(
                "treeID", col("treeID") + tree_id_offset
            )
        )
        tree_id_offset += stage.getNumTrees
    return reduce(DataFrame.union, stage_dfs)


def export_trees(spark: SparkSession, model: "RiskModel", model_path: str) -> DataFrame:
    """Export ``model`` as (tree_id, model_name, nodes) rows that reproduce its probabilities."""
    if model.family not in (FOREST, BOOSTED) or model.odds_factor != 1.0:
        raise ValueError(
            "Only a forest or boosted model without rescaled odds can be exported"
        )
    nodes_df = _read_saved_nodes(spark, model, model_path)
    node = col("nodeData")
    impurity_stats = node.impurityStats
    if model.family == FOREST:
        cover = impurity_stats[0] + impurity_stats[1]
        value = impurity_stats[1] / cover
    else:
        cover = impurity_stats[0]
        weight = nested_literal(model.fitted.stages[-1].treeWeights, "array<double>")[
            col("treeID")
        ]
        # MLlib's margin is half of the log-odds.
        value = 2 * weight * node.prediction

    is_split = node.leftChild >= 0
    feature = get(
        nested_literal(model.layout.names, "array<string>"), node.split.featureIndex
    )
    node_struct = struct(
        when(is_split, feature).alias("split_feature"),
        get(node.split.leftCategoriesOrThreshold, 0).alias("threshold"),
        when(is_split, node.leftChild).alias("left_child"),
        when(is_split, node.rightChild).alias("right_child"),
        cover.alias("cover"),
        when(~is_split, value).alias("leaf_value"),
    )
    sorted_nodes = sort_array(collect_list(struct(node.id, node_struct.alias("node"))))
    return nodes_df.groupBy(col("treeID").cast("bigint").alias("tree_id")).agg(
        lit(model.family).alias("model_name"), sorted_nodes["node"].alias("nodes")
    )


def auc_by_tree_count(
    df: DataFrame, model: TreeModel, tree_counts: Sequence[int]
) -> DataFrame:
    """Compute the exact AUC on labelled ``df`` for the model truncated to each of ``tree_counts``, in one pass."""
    tree_counts = sorted(set(tree_counts))
    outputs = map_from_arrays(
        lit(tree_counts), predict_staged_outputs(df, model, tree_counts)
    )
    # AUC depends only on the ranking of the scores, so raw sums can be used instead of probabilities.
    scores_df = df.select(LABEL, explode(outputs).alias("n_trees", "probability"))
    return model_quality(scores_df, ["n_trees"]).select("n_trees", "n_loans", "auc")
