"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    size,
    sort_array,
    when,
)

from riskframe.llm.chat import rotate_perspectives
from riskframe.llm.decontamination import find_leaks
from riskframe.llm.labels import in_fold
from riskframe.llm.language_model import score_documents
from riskframe.llm.licenses import scan_licenses
from riskframe.llm.main_text import example_pages, extract_main_text, fit_block_tree
from riskframe.llm.near_duplicates import similarity_classes
from riskframe.llm.pieces import PieceModel
from riskframe.llm.quality import QualityModel, fit_quality, quality_score
from riskframe.llm.signatures import SimilarityConfig
from riskframe.llm.tokenization import encode_documents
from riskframe.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from riskframe.llm.vector_search import quantize, top_inner_products
from riskframe.sources.tables import load_table

SCORE_THRESHOLD = 0.3
# (number of folds, index of the fold held out from training) for each model.
TOXICITY_HOLD_OUT = (4, 2)
QUALITY_HOLD_OUT = (5, 0)
LANGUAGE_MODEL_HOLD_OUT = (7, 2)


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, hold_out: tuple[int, int]
) -> DataFrame:
    labels = load_table(spark, data_dir, "labels")
    return labels.where(~in_fold(*hold_out)).select(
        "doc_id", col(label_col).alias("label")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = _load_training_labels(spark, data_dir, "toxic", TOXICITY_HOLD_OUT)
    return fit_toxicity(load_table(spark, data_dir, "documents"), labels)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = _load_training_labels(spark, data_dir, "quality", QUALITY_HOLD_OUT)
    return fit_quality(load_table(spark, data_dir, "documents"), labels)


def _predict_hold_out(
    docs: DataFrame, score: Column, hold_out: tuple[int, int]
) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(*hold_out).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= SCORE_THRESHOLD).cast("int"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = load_table(spark, data_dir, "documents")
    return _predict_hold_out(
        docs,
        toxicity_score(docs, train_toxicity_model(spark, data_dir)),
        TOXICITY_HOLD_OUT,
    )


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high-quality prose."""
    docs = load_table(spark, data_dir, "documents")
    return _predict_hold_out(
        docs,
        quality_score(docs, train_quality_model(spark, data_dir)),
        QUALITY_HOLD_OUT,
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors of every 100th embedding by quantized inner product, excluding self-matches."""
    embeddings = load_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_inner_products(vectors.where(col("vec_id") % 100 == 0), vectors)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum item coverage and leaked benchmark item ids."""
    docs = load_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, load_table(spark, data_dir, "benchmark")).groupBy("doc_id")
    summary = leaks.agg(
        F.max("coverage").alias("coverage"),
        sort_array(collect_list("item_id")).alias("items"),
    )
    return docs.join(summary, "doc_id", "left").select(
        "doc_id",
        summary["coverage"].isNotNull().alias("contaminated"),
        coalesce(summary["coverage"], lit(0.0)).alias("coverage"),
        coalesce(summary["items"], array()).alias("item_ids"),
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels.

    ``base_labels`` come from exact phrase matches; ``labels`` also includes template matches. The score is 1
    if any phrase matches, and the highest template containment otherwise.
    """
    matches = scan_licenses(load_table(spark, data_dir, "documents"))

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    max_containment = coalesce(array_max("notices.containment"), lit(0.0))
    return matches.select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").alias("first_word"),
        array_max("places.start").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", "notices.label")).alias("labels"),
        when(size("places") > 0, 1.0).otherwise(max_containment).alias("score"),
    )


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and the text decoded from them."""
    return encode_documents(
        load_table(spark, data_dir, "documents"), PieceModel.load(), round_trip=True
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six of seven corpus folds."""
    return score_documents(
        load_table(spark, data_dir, "documents"), in_fold(*LANGUAGE_MODEL_HOLD_OUT)
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    return extract_main_text(
        load_table(spark, data_dir, "pages"), fit_block_tree(example_pages(spark))
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each conversation into one masked training example per speaker."""
    return rotate_perspectives(load_table(spark, data_dir, "conversations"))


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count.

    Documents are linked if their three-word shingle sets have a Jaccard similarity of at least 90%.
    """
    return similarity_classes(
        load_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=90),
    )
