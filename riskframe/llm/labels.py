"""Label cleaning, fold assignment and training data sampling for the classifiers."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, length, xxhash64

# Maximum fraction of the per-label character budget that a single text may use.
_MAX_TEXT_FRACTION = 0.02


def in_fold(n_folds: int, fold: int) -> Column:
    """Return a predicate for rows in ``fold``, assigned by the CRC-32 of doc_id (as a string) modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one (doc_id, label) per ID. Labels other than 0 and 1 are dropped; conflicts resolve to 1."""
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col("label").cast("int").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max(col("label").cast("int")).alias("label")
    )


def sample_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_chars: int
) -> pa.Table:
    """Deterministically sample untruncated (label, text) rows, up to ``max_texts`` and ``max_chars`` per label."""
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    neg, pos = (
        labels.where(col("label") == label).orderBy(*sort_keys).limit(max_texts)
        for label in (0, 1)
    )
    text_length = length("text")
    texts = docs.select("doc_id", col("text").cast("string")).join(
        broadcast(neg.union(pos)), "doc_id"
    )
    deduplicated = texts.groupBy("label", "doc_id").agg(F.min("text").alias("text"))
    eligible = deduplicated.where(
        text_length.between(1, _MAX_TEXT_FRACTION * max_chars)
    )
    cumulative = eligible.withColumn(
        "chars",
        F.sum(text_length).over(Window.partitionBy("label").orderBy(*sort_keys)),
    )
    sample = cumulative.where(col("chars") <= max_chars).toArrow()
    return sample.sort_by("doc_id").select(["label", "text"])
