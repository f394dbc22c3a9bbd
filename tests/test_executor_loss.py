"""Tests that results are unchanged when executor loss is simulated by dropping cached blocks and shuffle outputs."""

import threading
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from riskframe.models.families import BoostedSpec
from riskframe.models.fitting import TrainingSet
from riskframe.operators.ranking import with_row_number
from riskframe.operators.sampling import sample_rows


def drop_cached_blocks(spark):
    block_manager_master = spark.sparkContext._jsc.sc().env().blockManager().master()
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        block_manager_master.removeRdd(rdd_id, True)


def drop_shuffle_outputs(spark):
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    shuffle_ids = map_output_tracker.shuffleStatuses().keysIterator()
    while shuffle_ids.hasNext():
        map_output_tracker.unregisterAllMapAndMergeOutput(shuffle_ids.next())


@contextmanager
def losing_blocks(spark, every_seconds):
    stop_event = threading.Event()

    def drop_blocks_periodically():
        while not stop_event.wait(every_seconds):
            drop_cached_blocks(spark)

    thread = threading.Thread(target=drop_blocks_periodically)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.usefixtures("many_partitions")
def test_samples_and_row_numbers_are_recomputed_deterministically(spark):
    df = spark.range(30_000).select((col("id") % 20_000).alias("id")).repartition(5)
    result = with_row_number(sample_rows(df, 4000), [desc("id")])
    expected = sorted(result.collect())
    drop_cached_blocks(spark)
    drop_shuffle_outputs(spark)
    assert sorted(result.collect()) == expected


def test_boosting_is_unaffected_by_cached_block_loss(spark, clean_table):
    training_set = TrainingSet.split(clean_table)
    spec = BoostedSpec(n_trees=14, max_depth=2)
    baseline = training_set.fit(spec)
    with losing_blocks(spark, every_seconds=0.4):
        with_block_loss = training_set.fit(spec)
    expected, actual = (
        model.fitted.stages[-1].featureImportances.toArray()
        for model in (baseline, with_block_loss)
    )
    np.testing.assert_allclose(expected, actual)
