"""Main text extraction from web pages: a decision tree classifies each block as content or boilerplate."""

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.html_blocks import extract_text_blocks
from riskframe.llm.html_examples import generate_labelled_pages
from riskframe.llm.tasks import Columns, as_valid_utf8, map_batches, text_slices
from riskframe.runtime import (
    cached,
    create_local_dataframe,
    temporary_folder,
    temporary_tables,
)


@dataclass(frozen=True)
class BlockTree:
    """A decision tree that classifies text blocks.

    ``nodes`` maps each node ID to a leaf prediction or a (feature index, threshold, left child, right child)
    split. Values less than or equal to the threshold go to the left child.
    """

    nodes: dict[int, bool | tuple[int, float, int, int]]

    def keeps(self, features: list[float]) -> bool:
        node = self.nodes[0]
        while isinstance(node, tuple):
            feature_index, threshold, left, right = node
            node = self.nodes[left if features[feature_index] <= threshold else right]
        return node

    def main_text(self, html: str | None) -> str:
        texts, features = extract_text_blocks(html)
        return "\n".join(compress(texts, map(self.keeps, features.tolist())))


def example_pages(spark: SparkSession) -> DataFrame:
    """Return the built-in training set of labelled (html, text) rows."""
    return create_local_dataframe(
        spark, generate_labelled_pages(), "html string, text string"
    ).coalesce(1)


def _label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for page in batch.to_pylist():
            texts, features = extract_text_blocks(page["html"])
            content_lines = set((page["text"] or "").split("\n"))
            yield features.tolist(), [float(text in content_lines) for text in texts]


def fit_block_tree(
    examples: DataFrame, max_depth: int = 10, min_leaf_blocks: int = 15
) -> BlockTree:
    """Train the block classifier on (html, text) rows. A block is labelled positive if it equals a line of text."""
    spark = examples.sparkSession
    blocks = map_batches(
        examples.select("html", "text"),
        _label_blocks,
        "features array<double>, label double",
    )
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=min_leaf_blocks, maxBins=64, seed=42
    )
    with cached(
        blocks.withColumn("features", array_to_vector("features"))
    ) as training_data, temporary_tables(spark):
        model_dir = temporary_folder(spark, "block-tree")
        classifier.fit(training_data).save(model_dir)
        nodes = spark.read.parquet(posixpath.join(model_dir, "data")).collect()
    leaves = {node.id: node.prediction > 0 for node in nodes if node.leftChild < 0}
    splits = {
        node.id: (
            node.split.featureIndex,
            *node.split.leftCategoriesOrThreshold,
            node.leftChild,
            node.rightChild,
        )
        for node in nodes
        if node.leftChild >= 0
    }
    return BlockTree(leaves | splits)


def extract_main_text(pages: DataFrame, tree: BlockTree) -> DataFrame:
    """Extract the main text of each (page_id, url, html) row, including duplicate rows, without a shuffle.

    Returns page_id, url, text and n_chars. The text contains the content blocks in page order, one per line,
    with character references decoded and whitespace (including <br>) collapsed to single spaces. Null HTML or
    a page without an article yields an empty text. Unclosed and unmatched tags are tolerated.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in text_slices(batch["html"]):
                texts = [
                    tree.main_text(html)
                    for html in batch["html"][row_slice].to_pylist()
                ]
                yield batch["page_id"][row_slice], batch["url"][row_slice], texts, list(
                    map(len, texts)
                )

    typed = pages.select(
        pages["page_id"].cast("long"),
        *(as_valid_utf8(name).alias(name) for name in ("url", "html"))
    )
    return map_batches(
        typed, extract_batches, "page_id long, url string, text string, n_chars long"
    )
