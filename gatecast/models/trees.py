"""Random forests and gradient-boosted trees, as MLlib models.

MLlib scans its training set once per level of every tree. Under squared loss, rows with identical
features are equivalent to one row with their mean label, weighted by their count. Delays and taxi
times are whole minutes, so boosting on those two trains on a few thousand pre-aggregated rows,
regardless of the number of flights. Wider feature sets gain little from aggregation, and a forest
must bootstrap individual rows, so both train on unaggregated rows, which are shuffled once.

MLlib also makes a dense copy of each row, including every one-hot feature, and scans it at every
level. It is therefore used only for small tables; ``binned_trees`` handles the larger ones.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    rint,
    sqrt,
    var_pop,
)

from gatecast.models.binned_trees import BinnedRows
from gatecast.models.encoding import (
    MAX_CATEGORIES,
    FEATURES_COL,
    fit_encoder,
    fit_vocabularies,
    add_category_indexes,
)
from gatecast.models.features import Features
from gatecast.models.linear import ErrorMetrics
from gatecast.models.tuning import GridSearchResult, argmin_error
from gatecast.operators.frames import all_not_null
from gatecast.operators.split import SEED, SPLIT_BUCKET, TUNING_BUCKET, is_fit_row
from gatecast.session import cached, concurrently
from gatecast.storage.shared import checkpoint, scratch

_LABEL = "_label"
_WEIGHT = "_weight"
_SPREAD = "_spread"
_GROUP = "_group"
_FIT, _VALIDATE = True, False
_MAX_MERGED_NUMERIC_FEATURES = 2

# MLlib stores four bytes per slot per row, plus a per-row overhead. A task needs enough slots to
# amortize the histograms it sends at every level, but must still fit in memory. Each extra task
# sends its own histograms, so only a few are added purely for parallelism.
_SLOTS_PER_ROW = 64
_MIN_SLOTS_PER_TASK = 1_200_000
_MAX_SLOTS_PER_TASK = 64_000_000
_TARGET_PARALLELISM = 8

# Up to these limits, MLlib's short in-JVM jobs outweigh the cost of its dense copy.
_MAX_DENSE_ROWS = 250_000
_MAX_DENSE_SLOTS = 200_000_000

# Rows with categorical features are rarely duplicates, so the task that aggregates a file holds
# nearly all of it in memory.
_MAX_ROWS_TO_MERGE = 500_000

_EMPTY_PREDICTIONS_SQL = (
    "SELECT *, double(NULL) AS prediction FROM __THIS__ WHERE false"
)


class TreeLearner(ABC):
    """Fits an encoder and trees as one ``PipelineModel`` on rows from ``operators.split``.

    Fitting fails if there are more than ``max_codes`` categories.
    """

    max_codes: int

    @abstractmethod
    def estimator(self, label: str) -> GBTRegressor | RandomForestRegressor:
        """Return the MLlib estimator configured with these hyperparameters."""

    @abstractmethod
    def merges(self, features: Features) -> bool:
        """Return whether to pre-aggregate rows with identical features before training."""

    def grow(self, encoded_df: DataFrame, label_offset: float) -> list[Transformer]:
        """Fit and return the pipeline stages that add ``prediction`` to encoded rows."""
        return [self.estimator(_LABEL).setWeightCol(_WEIGHT).fit(encoded_df)]

    @abstractmethod
    def grow_binned(self, rows: BinnedRows, label_offset: float) -> list[Transformer]:
        """Fit the same stages as ``grow`` from binned rows, which scales to any row count."""

    def fit(self, rows: DataFrame, features: Features) -> PipelineModel:
        return self.training_set(rows, features).fit([self])[0]

    def training_set(
        self, rows: DataFrame, features: Features, group: Column | None = None
    ) -> "TrainingSet":
        """Build the training set in the form that this learner requires."""
        return TrainingSet(rows, features, self.merges(features), group, self.max_codes)


@dataclass(frozen=True)
class RandomForestLearner(TreeLearner):
    """A random forest, which averages trees that are each trained on a bootstrap sample."""

    trees: int = 10
    max_depth: int = 10
    max_bins: int = 32
    seed: int = SEED
    max_codes: int = field(default=MAX_CATEGORIES, repr=False)

    def merges(self, features: Features) -> bool:
        return False

    def grow(self, encoded_df: DataFrame, label_offset: float) -> list[Transformer]:
        """Fit on labels centered by ``label_offset``, as a tree with an empty sample predicts 0."""
        centered_df = encoded_df.withColumn(_LABEL, col(_LABEL) - label_offset)
        forest = self.estimator(_LABEL).setPredictionCol("_gap").fit(centered_df)
        return [forest, _build_label_offset_stage(label_offset)]

    def grow_binned(self, rows: BinnedRows, label_offset: float) -> list[Transformer]:
        estimator = self.estimator(_LABEL).setPredictionCol("_gap")
        return [
            rows.less(label_offset).forest(estimator),
            _build_label_offset_stage(label_offset),
        ]

    def estimator(self, label: str) -> RandomForestRegressor:
        return RandomForestRegressor(
            featuresCol=FEATURES_COL,
            labelCol=label,
            numTrees=self.trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            seed=self.seed,
        )


@dataclass(frozen=True)
class GradientBoostingLearner(TreeLearner):
    """Gradient boosting with squared loss: each tree fits the residuals of the earlier ones."""

    trees: int = 10
    max_depth: int = 5
    max_bins: int = 32
    step: float = 0.1
    seed: int = SEED
    max_codes: int = field(default=MAX_CATEGORIES, repr=False)

    def merges(self, features: Features) -> bool:
        return (
            not features.categorical
            and len(features.numeric) <= _MAX_MERGED_NUMERIC_FEATURES
        )

    def grow_binned(self, rows: BinnedRows, label_offset: float) -> list[Transformer]:
        return [rows.boosted(self.estimator(_LABEL).setWeightCol(_WEIGHT))]

    def estimator(self, label: str) -> GBTRegressor:
        return GBTRegressor(
            featuresCol=FEATURES_COL,
            labelCol=label,
            maxIter=self.trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            stepSize=self.step,
            seed=self.seed,
        )


class TrainingSet:
    """Complete training rows, aggregated by ``group`` and feature values if ``preaggregate``.

    Methods accept a ``group`` value to filter on, and use all rows by default.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Features,
        preaggregate: bool,
        group: Column | None = None,
        max_codes: int = MAX_CATEGORIES,
    ):
        vocabularies = fit_vocabularies(rows, features, max_codes)
        self.slots = (
            _SLOTS_PER_ROW
            + len(features.numeric)
            + sum(map(len, vocabularies.values()))
        )
        self.encoder = fit_encoder(rows, features, vocabularies)
        self.indexes = {
            f"{column}_index": max(len(vocab), 1)
            for column, vocab in vocabularies.items()
        }
        self.codes = vocabularies
        self.numbers = features.numeric
        label = col(features.label).cast("double")
        rows = rows.filter(features.complete()).withColumn(_GROUP, lit(group))
        if preaggregate:
            aggregates = avg(label), count("*"), var_pop(label)
            table = checkpoint(rows.groupBy(*features.columns, _GROUP).agg(*aggregates))
            self.table = table.toDF(*features.columns, _GROUP, _LABEL, _WEIGHT, _SPREAD)
        else:
            row_stats = (
                label.alias(_LABEL),
                lit(1).alias(_WEIGHT),
                lit(0.0).alias(_SPREAD),
            )
            self.table = rows.select(
                *features.columns, _GROUP, *row_stats, SPLIT_BUCKET, TUNING_BUCKET
            )

    def fit(
        self, learners: Sequence[TreeLearner], group: object = None
    ) -> list[PipelineModel]:
        """Fit one model per learner concurrently. Models fitted on no rows return no rows."""
        table = _filter_by_group(self.table, group)
        dense_limit = min(_MAX_DENSE_ROWS, _MAX_DENSE_SLOTS // self.slots)
        # One extra row detects a large table, whose label offset is then recomputed from all rows.
        row_count, label_offset = (
            table.limit(dense_limit + 1).agg(count("*"), _rounded_mean_label()).first()
        )
        if not row_count:
            empty_stage = SQLTransformer(statement=_EMPTY_PREDICTIONS_SQL)
            return [PipelineModel([*self.encoder.stages, empty_stage])] * len(learners)
        if row_count <= dense_limit:
            fitted_stages = self._grow_dense(table, row_count, learners, label_offset)
        else:
            fitted_stages = self._grow_binned(table, learners)
        return [
            PipelineModel([*self.encoder.stages, *stages]) for stages in fitted_stages
        ]

    def size(self, group: object = None) -> int:
        """Return the number of rows before pre-aggregation."""
        return _filter_by_group(self.table, group).agg(F.sum(_WEIGHT)).first()[0] or 0

    def rmse(self, model: Transformer, group: object = None) -> float | None:
        """Return the model's RMSE on the rows."""
        squared_error = F.pow(col("prediction") - col(_LABEL), 2) + col(_SPREAD)
        scored_df = model.transform(_filter_by_group(self.table, group))
        return scored_df.agg(sqrt(_weighted_mean(squared_error))).first()[0]

    def rmse_by_tree(self, model: PipelineModel, group: object = None) -> list[float]:
        """Return a boosted model's RMSE after each boosting iteration."""
        table = _filter_by_group(self.table, group)
        (within_variance,) = table.agg(_weighted_mean(col(_SPREAD))).first()
        losses = get_tree_ensemble(model).evaluateEachIteration(
            self.encoder.transform(table), "squared"
        )
        return [math.sqrt(loss + within_variance) for loss in losses]

    def _grow_dense(
        self,
        table: DataFrame,
        row_count: int,
        learners: Sequence[TreeLearner],
        label_offset: float,
    ) -> list[list[Transformer]]:
        # MLlib caps the number of bins at the row count, and a one-hot feature needs two.
        table = table.union(table) if row_count < 2 else table
        encoded_df = self.encoder.transform(self._laid_out(table, row_count))
        with cached(encoded_df.select(FEATURES_COL, _LABEL, _WEIGHT)) as train_df:
            spark = train_df.sparkSession
            return concurrently(
                spark, lambda learner: learner.grow(train_df, label_offset), learners
            )

    def _grow_binned(
        self, table: DataFrame, learners: Sequence[TreeLearner]
    ) -> list[list[Transformer]]:
        spark = table.sparkSession
        columns = (*self.indexes, *self.numbers, _LABEL, _WEIGHT)
        with scratch(spark, rows_per_file=_MAX_ROWS_TO_MERGE) as materialize:
            indexed_df = materialize(
                add_category_indexes(table, self.codes).select(*columns)
            )
            (label_offset,) = indexed_df.agg(_rounded_mean_label()).first()
            valid_df = indexed_df.filter(all_not_null(self.indexes))
            rows = BinnedRows(valid_df, self.indexes, self.numbers, _LABEL, _WEIGHT)
            return concurrently(
                spark, lambda learner: learner.grow_binned(rows, label_offset), learners
            )

    def _laid_out(self, table: DataFrame, row_count: int) -> DataFrame:
        """Repartition and sort by value so that a seed yields the same trees on any cluster."""
        total_slots = row_count * self.slots
        parallelism = min(total_slots / _MIN_SLOTS_PER_TASK, _TARGET_PARALLELISM)
        num_partitions = math.ceil(max(parallelism, total_slots / _MAX_SLOTS_PER_TASK))
        sort_cols = table.drop(_GROUP, _SPREAD).columns
        return table.repartition(num_partitions, *sort_cols).sortWithinPartitions(
            *sort_cols
        )


def get_tree_ensemble(model: PipelineModel) -> Transformer | None:
    """Return the model's MLlib tree ensemble stage, or None if it was fitted on no rows."""
    return next(
        (stage for stage in model.stages if hasattr(type(stage), "trees")), None
    )


def fit_tree_learners(
    rows: DataFrame, features: Features, learners: Sequence[TreeLearner]
) -> list[PipelineModel]:
    """Fit one model per learner, sharing a training set among learners that need the same form."""
    models = {}
    for preaggregate in {learner.merges(features) for learner in learners}:
        batch = [
            learner for learner in learners if learner.merges(features) == preaggregate
        ]
        most_permissive = max(batch, key=lambda learner: learner.max_codes)
        models |= zip(
            batch, most_permissive.training_set(rows, features).fit(batch), strict=True
        )
    return [models[learner] for learner in learners]


def compute_feature_importances(
    train_df: DataFrame,
    features: Features,
    learner: TreeLearner = RandomForestLearner(),
) -> tuple[int, dict[str, float]]:
    """Return the training row count and each numeric feature's share of the error reduction."""
    training_set = learner.training_set(train_df, features)
    ensemble = get_tree_ensemble(*training_set.fit([learner]))
    importances = [0.0] * len(features.numeric)
    if ensemble is not None:
        importances = ensemble.featureImportances.toArray()[
            -len(importances) :
        ].tolist()
    return training_set.size(), dict(zip(features.numeric, importances, strict=True))


def compute_boosting_curve(
    train_df: DataFrame, features: Features, learner: GradientBoostingLearner
) -> list[tuple[ErrorMetrics, ErrorMetrics]]:
    """Return the training and validation error after each iteration of a single boosting run."""
    training_set = learner.training_set(train_df, features, is_fit_row())
    (model,) = training_set.fit([learner], _FIT)

    def compute_curve(group: bool) -> list[ErrorMetrics]:
        n = training_set.size(group)
        if n and get_tree_ensemble(model) is not None:
            return [
                ErrorMetrics(n, rmse)
                for rmse in training_set.rmse_by_tree(model, group)
            ]
        return [ErrorMetrics(n, None)] * learner.trees

    return list(zip(compute_curve(_FIT), compute_curve(_VALIDATE), strict=True))


def grid_search_boosting(
    train_df: DataFrame, features: Features, grid: Sequence[GradientBoostingLearner]
) -> GridSearchResult:
    """Validate each candidate and refit the best on all rows, falling back to the first."""
    training_set = grid[0].training_set(train_df, features, is_fit_row())
    models = training_set.fit(grid, _FIT)
    n = training_set.size(_VALIDATE)
    errors = concurrently(
        train_df.sparkSession, lambda model: training_set.rmse(model, _VALIDATE), models
    )
    best_index = argmin_error(errors)
    return GridSearchResult(
        [ErrorMetrics(n, rmse) for rmse in errors],
        best_index,
        training_set.fit([grid[best_index or 0]])[0],
    )


def _rounded_mean_label() -> Column:
    return least(greatest(rint(avg(_LABEL)), F.min(_LABEL)), F.max(_LABEL))


def _build_label_offset_stage(label_offset: float) -> Transformer:
    statement = (
        f"SELECT * EXCEPT (_gap), _gap + {label_offset!r}D AS prediction FROM __THIS__"
    )
    return SQLTransformer(statement=statement)


def _filter_by_group(rows: DataFrame, group: object) -> DataFrame:
    return rows if group is None else rows.filter(col(_GROUP) == group)


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col(_WEIGHT)) / F.sum(_WEIGHT)
