"""Text quality scoring with kernel ridge regression on document statistics, calibrated to a probability.

Random Fourier features approximate a Gaussian kernel, so training solves a fixed-size linear system. Each
partition accumulates the normal equations for its labelled rows, and only these partial sums are shuffled.
The sums are kept per fold to give every row an out-of-fold score. Isotonic regression then maps those
scores to the fraction of high-quality texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit, pmod, xxhash64

from riskframe.llm.labels import clean_labels
from riskframe.llm.tasks import Columns, map_batches, map_texts
from riskframe.llm.text_statistics import STATISTICS, text_statistics
from riskframe.llm.words import build_list_array
from riskframe.operators.joins import split_by_bitmap_filter
from riskframe.runtime import materialize

_FOLDS = 5
_MAX_Z_SCORE = 6
_MIN_STDDEV = 0.01
_CALIBRATION_BINS = 200
_ROWS_PER_BATCH = 4096
_LOG_WORDS_INDEX = STATISTICS.index("log_words")


@dataclass(frozen=True)
class QualityConfig:
    """Hyperparameters of the quality model.

    ``bandwidth`` is the kernel width in standard deviations per statistic; ``penalty`` is the L2 penalty.
    """

    n_features: int = 384
    bandwidth: float = 1.25
    penalty: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features for a Gaussian kernel on standardized statistics, with a trailing intercept column."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, means: np.ndarray, stddevs: np.ndarray, config: QualityConfig
    ) -> "FourierFeatures":
        rng = np.random.default_rng(config.seed)
        kernel_width = config.bandwidth * np.sqrt(len(means))
        frequencies = rng.normal(0, 1 / kernel_width, (len(means), config.n_features))
        phases = rng.uniform(0, 2 * np.pi, config.n_features)
        return cls(means, stddevs.clip(_MIN_STDDEV), frequencies, phases)

    def of(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = ((statistics - self.means) / self.deviations).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        cosine_features = np.sqrt(2 / len(self.phases)) * np.cos(
            z_scores @ self.frequencies + self.phases
        )
        return np.column_stack([cosine_features, np.ones(len(statistics))])


@dataclass(frozen=True)
class QualityModel:
    """A calibrated ridge model.

    Raw scores at ``boundaries`` map to the probabilities in ``chances``, with linear interpolation in between.
    """

    features: FourierFeatures
    coefficients: np.ndarray
    boundaries: np.ndarray
    chances: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        statistics = text_statistics(texts)
        probabilities = np.interp(
            self.features.of(statistics) @ self.coefficients,
            self.boundaries,
            self.chances,
        )
        return np.where(
            statistics[:, _LOG_WORDS_INDEX] > 0, probabilities.clip(0, 1), 0.0
        )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return build_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _iter_example_batches(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple]:
    """Yield (features, labels, folds) in batches of at most ``_ROWS_PER_BATCH`` rows."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            rows = batch.slice(start, _ROWS_PER_BATCH)
            statistics = rows["statistics"].flatten().to_numpy().reshape(len(rows), -1)
            yield features.of(statistics), rows["label"].to_numpy(), rows[
                "fold"
            ].to_numpy()


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'y] for each fold, where Z holds the features and y the labels."""
    dim = len(features.phases) + 1

    def accumulate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros((_FOLDS, dim, dim + 1))
        for z, labels, folds in _iter_example_batches(batches, features):
            for fold in np.unique(folds):
                sums[fold] += (
                    z[folds == fold].T @ np.column_stack([z, labels])[folds == fold]
                )
        if sums.any():
            yield np.arange(_FOLDS * dim), _to_list_array(sums.reshape(-1, dim + 1))

    partial_sums = map_batches(
        examples, accumulate_partition, "line long, sums array<double>"
    )
    equations = np.zeros((_FOLDS * dim, dim + 1))
    for row_index, sums in (
        partial_sums.groupBy("line")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    ):
        equations[row_index] = sums.toArray()
    return equations.reshape(_FOLDS, dim, dim + 1)


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _calibrate(
    examples: DataFrame, features: FourierFeatures, fold_coefficients: np.ndarray
) -> list[np.ndarray]:
    """Fit isotonic regression on binned out-of-fold scores and return its boundaries and probabilities."""

    def score_out_of_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for z, labels, folds in _iter_example_batches(batches, features):
            scores = (z * fold_coefficients[folds]).sum(axis=1).clip(-1, 2)
            yield np.round(scores * _CALIBRATION_BINS) / _CALIBRATION_BINS, labels

    scored = map_batches(examples, score_out_of_fold, "score double, label int")
    bins = scored.groupBy("score").agg(
        avg("label").alias("label"), count("*").alias("weight")
    )
    calibrator = IsotonicRegression(featuresCol="score", weightCol="weight").fit(
        bins.coalesce(1)
    )
    return [calibrator.boundaries.toArray(), calibrator.predictions.toArray()]


def fit_quality(
    docs: DataFrame, labels: DataFrame, config: QualityConfig = QualityConfig()
) -> QualityModel:
    """Train a quality model on all ``docs`` (doc_id, text) that have a match in ``labels`` (doc_id, label).

    Null labels and texts without words are ignored, and rows are deduplicated. With no training examples,
    the model scores every text that has words as 1.
    """
    statistics = map_texts(
        docs, lambda texts: _to_list_array(text_statistics(texts)), "array<double>"
    )
    labels = clean_labels(labels)
    candidate_docs, _ = split_by_bitmap_filter(
        docs.select("doc_id", "text"), labels, xxhash64(expr("string(doc_id)"))
    )
    doc_statistics = candidate_docs.select(
        "doc_id", statistics.alias("statistics")
    ).distinct()
    fold = pmod(xxhash64("statistics"), lit(_FOLDS))
    examples = materialize(
        doc_statistics.join(labels, "doc_id").withColumn("fold", fold), "examples"
    )
    examples = examples.where(col("statistics")[_LOG_WORDS_INDEX] > 0)
    if examples.isEmpty():
        features = FourierFeatures.draw(
            np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)), config
        )
        return QualityModel(
            features, np.zeros(config.n_features + 1), np.zeros(1), np.ones(1)
        )

    moments = examples.agg(
        Summarizer.metrics("mean", "std").summary(array_to_vector("statistics"))
    ).first()[0]
    features = FourierFeatures.draw(
        moments["mean"].toArray(), moments["std"].toArray(), config
    )
    equations = _normal_equations(examples, features)
    total = equations.sum(axis=0)
    fold_coefficients = np.array(
        [_solve_ridge(total - held_out, config.penalty) for held_out in equations]
    )
    return QualityModel(
        features,
        _solve_ridge(total, config.penalty),
        *_calibrate(examples, features, fold_coefficients)
    )


def quality_score(docs: DataFrame, model: QualityModel) -> Column:
    """Return the probability that ``docs.text`` is high quality, based on the full text.

    Null texts and texts without words score 0.
    """
    return map_texts(docs, lambda texts: pa.array(model.scores(texts)), "double")
