"""Create the train/test split shared by all trainers and fit model specs on it."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from riskframe.functions.columns import column_or_null
from riskframe.loans import LABEL, SPLIT, TEST, TRAIN
from riskframe.models.bagging import grow_forest
from riskframe.models.binning import BinnedDataset, binned_rows
from riskframe.models.boosting import grow_boosted, tree_weights
from riskframe.models.families import (
    BALANCED_WEIGHT,
    FEATURES,
    POSITIVE_WEIGHT,
    BoostedSpec,
    Forest,
    NeuralSpec,
    ModelSpec,
)
from riskframe.models.risk_model import (
    RiskModel,
    configure_probability_output,
    with_feature_vector,
)
from riskframe.models.tree_import import Grown, import_trees
from riskframe.operators import sampling
from riskframe.operators.encoding import FeatureLayout, feature_array
from riskframe.operators.sampling import DEFAULT_SEED, DRAW
from riskframe.runtime import (
    cached,
    ensure_checkpoint_dir,
    run_concurrently,
    create_local_dataframe,
)

# Training makes many passes, so use a few large partitions. The partition count depends only on the row count,
# so a given seed produces the same trees on any cluster.
_MIN_TASKS = 2
_SMALL_TASKS = 64
_MIN_ROWS_PER_TASK = 15_000
_MAX_ROWS_PER_TASK = 2_000_000

# Label metadata that declares the number of classes, so MLlib does not scan the data to infer it.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def assign_fold(n_folds: int, seed: int) -> Column:
    """Assign a 0-based fold by hashing the loan id, so that duplicates of a loan cannot leak across folds."""
    return pmod(xxhash64(lit(f"fold/{seed}"), coalesce("id", DRAW)), lit(n_folds))


class _BinnedDatasetCache(ExitStack):
    """Bin each DataFrame once for all tree models fitted on it, and cache the result until the context exits.

    ``sources`` maps a feature vector DataFrame to its source (values, label, draw) DataFrame. When available, the
    source is binned directly, which avoids building vectors if only tree models are fitted.
    """

    def __init__(
        self, n_partitions: int, sources: Mapping[DataFrame, DataFrame]
    ) -> None:
        super().__init__()
        self._n_partitions = n_partitions
        self._sources = sources
        self._locks: dict[DataFrame, threading.Lock] = {}
        self._binned: dict[DataFrame, BinnedDataset] = {}

    def of(self, rows: DataFrame, n_rows: int) -> BinnedDataset:
        with self._locks.setdefault(rows, threading.Lock()):
            if rows not in self._binned:
                source_df = self._sources.get(
                    rows, rows.select(vector_to_array(col(FEATURES)), LABEL, DRAW)
                )
                renamed_df = source_df.toDF("values", "label", "draw")
                self._binned[rows] = self.enter_context(
                    binned_rows(renamed_df, n_rows, self._n_partitions)
                )
            return self._binned[rows]


@dataclass(frozen=True)
class Examples:
    """Labelled feature vectors for training, with the row count of each class."""

    rows: DataFrame
    layout: FeatureLayout
    sizes: Mapping[int, int]
    seed: int
    binned_sets: _BinnedDatasetCache

    def where(self, condition: Column) -> "Examples":
        filtered_df = self.rows.where(condition)
        return replace(self, rows=filtered_df, sizes=sampling.class_sizes(filtered_df))

    def fit(self, spec: ModelSpec) -> RiskModel:
        """Fit a model. A forest's subforests are trained concurrently."""
        if not isinstance(spec, Forest):
            return self.fit_whole(spec)
        return RiskModel.of_groves(self._per_grove(Examples.fit_whole, spec))

    def grow(self, forest: Forest) -> list[Grown]:
        """Train the same subforests as ``fit``, without converting them to a model."""
        self._require_both_classes()
        return self._per_grove(Examples._grow_trees, forest)

    def _per_grove[T](
        self, fit_fn: Callable[["Examples", Forest], T], forest: Forest
    ) -> list[T]:
        jobs = [
            partial(fit_fn, replace(self, seed=self.seed + i), spec)
            for i, spec in enumerate(forest.groves())
        ]
        return run_concurrently(self.rows.sparkSession, jobs)

    def _require_both_classes(self) -> None:
        if not (self.sizes.get(0) and self.sizes.get(1)):
            raise ValueError("Training needs both paid and defaulted loans")

    def fit_whole(self, spec: ModelSpec) -> RiskModel:
        """Fit a single classifier, balancing the classes with sample weights or by oversampling."""
        self._require_both_classes()
        stages = spec.stages(len(self.layout.names), self.seed)
        if isinstance(spec, Forest | BoostedSpec):
            fitted = PipelineModel(
                [import_trees(self.rows.sparkSession, *stages, self._grow_trees(spec))]
            )
        else:
            df = (
                sampling.oversample(self.rows)
                if isinstance(spec, NeuralSpec)
                else self.rows
            )
            weighted_df = df.select(
                FEATURES,
                col(LABEL).alias(LABEL, metadata=_BINARY_LABEL),
                *self._weights(),
            )
            fitted = Pipeline(stages=stages).fit(
                weighted_df.coalesce(self._tasks(spec))
            )
        configure_probability_output(fitted.stages[-1])
        return RiskModel(spec.family, self.layout, fitted)

    def _weights(self) -> list[Column]:
        return [
            sampling.balanced_weight(self.sizes).alias(BALANCED_WEIGHT),
            sampling.positive_weight(self.sizes).alias(POSITIVE_WEIGHT),
        ]

    def _grow_trees(self, spec: Forest | BoostedSpec) -> Grown:
        """Train the trees on binned blocks, avoiding MLlib's overhead of several objects per row."""
        spark = self.rows.sparkSession
        [estimator] = spec.stages(len(self.layout.names), self.seed)
        labels_df = create_local_dataframe(spark, [(0,), (1,)], f"{LABEL} int")
        class_weights = tuple(
            row[estimator.getWeightCol()]
            for row in labels_df.select(*self._weights()).collect()
        )
        binned = self.binned_sets.of(self.rows, sum(self.sizes.values()))
        is_forest = isinstance(spec, Forest)
        grow_fn, weights = (
            (grow_forest, [1.0] * spec.n_trees)
            if is_forest
            else (grow_boosted, tree_weights(estimator))
        )
        trees, rules = grow_fn(binned, estimator, class_weights)
        return Grown(is_forest, trees, weights, rules, binned.bins)

    def _tasks(self, spec: ModelSpec) -> int:
        return max(ceil(sum(self.sizes.values()) / spec.min_task_rows), _MIN_TASKS)


@dataclass(frozen=True)
class TrainingSet:
    """A cleaned, encoded table in which each row is assigned to the train or test split."""

    rows: DataFrame
    layout: FeatureLayout
    train_sizes: Mapping[int, int]
    n_test: int
    test_fraction: float
    seed: int

    @classmethod
    def split(
        cls, clean_df: DataFrame, test_fraction: float = 0.2, seed: int = DEFAULT_SEED
    ) -> "TrainingSet":
        """Hold out ``test_fraction`` of each class, or reuse the split column if the table already has one.

        The split is deterministic for the same rows and seed.
        """
        clean_df = clean_df.withColumn("id", column_or_null(clean_df, "id", "bigint"))
        if SPLIT in clean_df.columns:
            return cls._as_marked(clean_df, seed)
        split_df, holdout = sampling.split_train_test(
            clean_df, test_fraction, seed, sampling.fraction_quotas
        )
        train_sizes = {
            label: size - holdout.quotas[label] for label, size in holdout.sizes.items()
        }
        layout = FeatureLayout.of_table(clean_df)
        return cls(
            split_df,
            layout,
            train_sizes,
            sum(holdout.quotas.values()),
            test_fraction,
            seed,
        )

    @classmethod
    def _as_marked(cls, table: DataFrame, seed: int) -> "TrainingSet":
        train_sizes = sampling.class_sizes(table.where(col(SPLIT) == TRAIN))
        n_test = table.where(col(SPLIT) == TEST).count()
        test_fraction = n_test / max(n_test + sum(train_sizes.values()), 1)
        split_df = sampling.with_draws(table, seed, "order")
        return cls(
            split_df,
            FeatureLayout.of_table(table),
            train_sizes,
            n_test,
            test_fraction,
            seed,
        )

    @property
    def n_train(self) -> int:
        return sum(self.train_sizes.values())

    @property
    def test_rows(self) -> DataFrame:
        return self.rows.where(col(SPLIT) == TEST)

    @contextmanager
    def examples(self) -> Iterator[Examples]:
        """Yield the training rows as feature vectors, cached on first use.

        Bootstrap counts and subsampling depend on row position. Partitioning and sorting by draw
        ensures that a partition recomputed after an executor loss has the same row order.
        """
        spark = self.rows.sparkSession
        ensure_checkpoint_dir(spark)
        n_small_partitions = min(ceil(self.n_train / _MIN_ROWS_PER_TASK), _SMALL_TASKS)
        n_partitions = max(
            _MIN_TASKS, n_small_partitions, ceil(self.n_train / _MAX_ROWS_PER_TASK)
        )
        train_df = self.rows.where(col(SPLIT) == TRAIN)
        source_df = train_df.select(
            feature_array(train_df, self.layout.names, absent=0.0), LABEL, DRAW
        )
        vectors_df = (
            with_feature_vector(train_df, self.layout)
            .select("id", LABEL, DRAW, FEATURES)
            .repartition(n_partitions, DRAW)
            .sortWithinPartitions(DRAW)
        )
        with (
            cached(vectors_df),
            _BinnedDatasetCache(n_partitions, {vectors_df: source_df}) as binned_cache,
        ):
            yield Examples(
                vectors_df, self.layout, self.train_sizes, self.seed, binned_cache
            )

    def fit(self, spec: ModelSpec) -> RiskModel:
        with self.examples() as examples:
            return examples.fit(spec)
