"""Test that multi-step jobs return the same results after losing shuffle files, as happens on executor loss."""

from random import Random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from riskframe.llm.language_model import score_documents
from riskframe.llm.near_duplicates import similarity_classes
from riskframe.llm.pieces import PieceModel
from riskframe.llm.tokenization import encode_documents
from tests.llm.corpus import make_documents, generate_prose
from tests.test_executor_loss import drop_cached_blocks, drop_shuffle_outputs

JOBS = {
    "classes": similarity_classes,
    "scores": lambda docs: score_documents(docs, col("doc_id") % 3 == 0),
    "tokens": lambda docs: encode_documents(docs, PieceModel.load()),
}


@pytest.mark.parametrize("job", JOBS)
def test_executor_loss_between_steps_does_not_change_results(spark, monkeypatch, job):
    # After a round-robin repartition, a retried task may see the rows in a different order.
    docs = make_documents(
        spark, [f"{generate_prose(Random(n % 8), 12)} {n}" for n in range(40)]
    ).repartition(3)
    expected = sorted(JOBS[job](docs).collect())
    original_write = DataFrameWriter.parquet

    def write_and_simulate_executor_loss(*args, **kwargs):
        original_write(*args, **kwargs)
        drop_cached_blocks(spark)
        drop_shuffle_outputs(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_simulate_executor_loss)
    actual = JOBS[job](docs)
    assert sorted(actual.collect()) == expected
    drop_shuffle_outputs(spark)
    assert sorted(actual.collect()) == expected
