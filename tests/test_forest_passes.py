"""Tests for the data cached across random forest training passes, using synthetic loans."""

import numpy as np
from pyspark.sql.functions import col

from riskframe.loans import LABEL
from riskframe.models import binning
from riskframe.models.families import FEATURES, Forest
from tests.test_tree_growing import make_training_set


def get_cached_rdd_ids(spark):
    return {
        rdd_info.id() for rdd_info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
    }


def test_forest_caches_binned_blocks_but_not_feature_vectors(spark):
    data = make_training_set(spark, n_features=6)
    before = get_cached_rdd_ids(spark)
    with data.examples() as examples:
        examples.fit(Forest(n_trees=1, max_depth=2))
        assert get_cached_rdd_ids(spark) - before == {
            examples.binned_sets.of(examples.rows, data.n_train).blocks.id()
        }


def test_binned_blocks_preserve_row_order(spark, monkeypatch):
    monkeypatch.setattr(binning, "_BLOCK_ROWS", 300)
    with make_training_set(spark, n_features=6).examples() as examples:
        for subset in (examples, examples.where(col("id") % 3 > 0)):
            bins, blocks = subset.binned_sets.of(
                subset.rows, sum(subset.sizes.values())
            )
            blocks, rows = (
                sorted(blocks.collect(), key=lambda block: block.number),
                subset.rows.collect(),
            )
            expected = bins.pack(np.array([row[FEATURES].toArray() for row in rows]).T)
            np.testing.assert_array_equal(
                np.hstack([block.words for block in blocks]), expected
            )
            assert np.hstack([block.labels for block in blocks]).tolist() == [
                row[LABEL] for row in rows
            ]
