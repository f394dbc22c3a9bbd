"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes a SparkSession, the output of the previous stage, and the directory of Parquet tables
that contains the labelled documents and the benchmark.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.decontamination import drop_leaks
from riskframe.llm.near_duplicates import drop_near_duplicates
from riskframe.llm.pieces import PieceModel
from riskframe.llm.quality import quality_score
from riskframe.llm.queries import (
    SCORE_THRESHOLD,
    train_quality_model,
    train_toxicity_model,
)
from riskframe.llm.tokenization import encode_documents
from riskframe.llm.toxicity import toxicity_score
from riskframe.runtime import materialize_with_cleanup
from riskframe.sources.tables import load_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null text or no words."""
    return docs.where(
        quality_score(docs, train_quality_model(spark, sf_dir)) >= SCORE_THRESHOLD
    )


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Null and empty texts are kept."""
    return docs.where(
        toxicity_score(docs, train_toxicity_model(spark, sf_dir)) < SCORE_THRESHOLD
    )


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the smallest doc_id.

    Empty texts are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by a benchmark item. Null and empty texts are kept."""
    return drop_leaks(docs, load_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, n_tokens and token_ids for each row. Null and empty texts produce no tokens."""
    return encode_documents(docs, PieceModel.load())


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_harmless),
    ("near_duplicates", keep_originals),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet on shared storage."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs
