"""Test single-pass scoring of multiple models against MLlib, using synthetic loans."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import array, col
from riskframe.models.families import BoostedSpec, Forest, LinearSpec, NeuralSpec
from riskframe.models.risk_model import (
    MEMBER_PREFIX,
    PROBABILITIES,
    with_feature_vector,
)
from riskframe.models.stacking import blend
from tests.support import get_physical_plan
from tests.test_tree_growing import make_training_set

MODEL_CONFIGS = (
    Forest(3, 3),
    BoostedSpec(2, 2),
    NeuralSpec(hidden_layers=(4, 3), iterations=5),
    LinearSpec(),
)


def test_stacked_batch_scores_match_mllib_for_all_model_families(spark):
    data = make_training_set(spark, n_features=6)
    test_df = with_feature_vector(data.test_rows, data.layout)
    with data.examples() as examples:
        ensemble = blend(
            [examples.fit_whole(config) for config in MODEL_CONFIGS], test_df
        )
    scored_df = ensemble.score(test_df)
    assert "ArrowEvalPython" in get_physical_plan(scored_df)
    column_map = {
        f"p_{config.family}": MEMBER_PREFIX + config.family for config in MODEL_CONFIGS
    } | {"probability": PROBABILITIES}
    expected = array(*(vector_to_array(col(name))[1] for name in column_map.values()))
    score_pairs = (
        ensemble.fitted.transform(scored_df)
        .select(array(*column_map), expected)
        .collect()
    )
    np.testing.assert_allclose(*zip(*score_pairs), rtol=1e-10)
