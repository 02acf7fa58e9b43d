"""Random forests and gradient-boosted trees for data too large for MLlib's dense row format.

The algorithm, hyperparameters and resulting model are MLlib's. However, each row is stored as bin
indexes for numeric features and category indexes for categorical ones, and duplicates are merged
into one weighted row. A forest merges only rows that also share a label: the bootstrap samples each
row Poisson(1) times, so ``n`` identical rows are sampled Poisson(``n``) times in total.
"""

import json
import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml import Transformer
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gatecast.models.tree_levels import (
    Block,
    Slots,
    make_tree_traversal,
    grow,
    compute_node_predictions,
    runs,
)
from gatecast.operators.frames import stack
from gatecast.operators.ranks import add_cumulative_counts
from gatecast.session import register_pickle_by_value
from gatecast.storage import files
from gatecast.storage.shared import one_file_per_task, scratch, scratch_folder

register_pickle_by_value(__name__)

_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 500_000
_MAX_WEIGHTS_PER_TASK = 16_000_000
_TARGET_PARALLELISM = 8
_MIN_RANGES = 10_000


class BinnedRows:
    """Training rows with finite ``numeric_cols``, a ``label`` and an integer ``weight_col``.

    ``category_counts`` maps each category index column to its number of categories. For a random
    forest, every weight must be 1.
    """

    def __init__(
        self,
        rows: DataFrame,
        category_counts: Mapping[str, int],
        numeric_cols: Sequence[str],
        label: str,
        weight_col: str,
    ):
        self.rows = rows
        self.indexes = category_counts
        self.numbers = numeric_cols
        self.label, self.weight = label, weight_col

    def less(self, offset: float) -> "BinnedRows":
        """Return a copy with ``offset`` subtracted from every label."""
        shifted_df = self.rows.withColumn(self.label, col(self.label) - offset)
        return BinnedRows(
            shifted_df, self.indexes, self.numbers, self.label, self.weight
        )

    def forest(self, estimator: RandomForestRegressor) -> RandomForestRegressionModel:
        """Fit a random forest, sampling a third of the features per node (all for one tree)."""
        num_trees = estimator.getNumTrees()
        seed = estimator.getSeed() % 2**64
        with self._blocks(estimator.getMaxBins(), num_trees, seed) as (blocks, layout):
            features_per_node = (
                math.ceil(layout.features / 3) if num_trees > 1 else layout.features
            )
            nodes = grow(
                blocks,
                layout,
                num_trees,
                estimator.getMaxDepth(),
                features_per_node,
                seed,
            )
        trees = [_extract_tree(nodes, tree_id) for tree_id in range(num_trees)]
        return self._model(
            RandomForestRegressionModel, estimator, trees, [1.0] * num_trees, layout
        )

    def boosted(self, estimator: GBTRegressor) -> GBTRegressionModel:
        """Fit the first tree to the labels, and later ones to the negative squared-loss gradient."""
        max_depth, trees = estimator.getMaxDepth(), []
        tree_weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
        with self._blocks(estimator.getMaxBins()) as (blocks, layout):
            for _ in tree_weights:
                gradient_mapper = _make_gradient_mapper(
                    list(zip(trees, tree_weights)), layout, max_depth
                )
                with _persist_temporarily(blocks.map(gradient_mapper)) as target_blocks:
                    trees.append(
                        grow(target_blocks, layout, 1, max_depth, layout.features, 0)
                    )
        return self._model(GBTRegressionModel, estimator, trees, tree_weights, layout)

    def cuts(self, max_bins: int) -> list[list[float]]:
        """Return each numeric feature's thresholds for bins of approximately equal weight.

        High-cardinality features are first aggregated into ranges, whose boundaries are quantiles
        of both the weight and the distinct values.
        """
        if not self.numbers:
            return []
        numeric_exprs = (col(name).cast("double") for name in self.numbers)
        values_df = self.rows.select(
            stack(numeric_exprs, "number", "value"), col(self.weight).alias("n")
        )
        counts_df = values_df.groupBy("number", "value").agg(
            F.sum("n").alias("n"), lit(1).alias("k")
        )
        cumulative_df = add_cumulative_counts(
            counts_df, ["number"], "value", ("n", "k")
        )
        num_ranges = max(max_bins**2, _MIN_RANGES)
        range_keys = (
            F.expr(f"({c}_upto - {c}) * {num_ranges} DIV {c}_total") for c in ("n", "k")
        )
        aggregates = (
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("n").alias("n"),
        )
        ranges_df = (
            cumulative_df.groupBy("number", *range_keys)
            .agg(*aggregates)
            .select("number", "low", "high", "n")
        )
        ranges_by_feature = [[] for _ in self.numbers]
        for feature_index, *value_range in sorted(ranges_df.collect()):
            ranges_by_feature[feature_index].append(value_range)
        return [
            _compute_bin_thresholds(ranges, max_bins) for ranges in ranges_by_feature
        ]

    @contextmanager
    def _blocks(
        self, max_bins: int, num_samples: int = 0, seed: int = 0
    ) -> Iterator[tuple[RDD, Slots]]:
        """Yield the binned, merged rows as persisted blocks, along with their slot layout.

        Partitioning and order depend only on row values, so a seed reproduces the bootstrap samples.
        """
        thresholds = self.cuts(max_bins)
        layout = Slots(list(self.indexes.values()), thresholds)
        index_exprs = [f"int(`{name}`)" for name in self.indexes]
        index_exprs += [
            _build_bin_index_sql(name, feature_thresholds)
            for name, feature_thresholds in zip(self.numbers, thresholds, strict=True)
        ]
        slot_cols = {
            f"slot_{i}": F.expr(f"{layout.starts[i]} + {expr}")
            for i, expr in enumerate(index_exprs)
        }
        binned_df = self.rows.withColumns(slot_cols)
        weight_sum = F.sum(self.weight)
        weighted_label_sum = F.sum(col(self.label) * col(self.weight))
        if num_samples:
            merged_df = binned_df.groupBy(*slot_cols, self.label).agg(weight_sum)
        else:
            merged_df = binned_df.groupBy(*slot_cols).agg(
                weighted_label_sum / weight_sum, weight_sum
            )
        partition_keys = [*slot_cols, "label"] if num_samples else list(slot_cols)
        with scratch(self.rows.sparkSession) as store:
            with one_file_per_task(self.rows.sparkSession):
                merged_df = store(merged_df.toDF(*slot_cols, "label", "weight"))
            row_count = merged_df.count()
            target_partitions = min(row_count / _MIN_ROWS_PER_TASK, _TARGET_PARALLELISM)
            min_partitions = row_count / min(
                _MAX_ROWS_PER_TASK, _MAX_WEIGHTS_PER_TASK / max(num_samples, 1)
            )
            partitioned_df = merged_df.repartition(
                math.ceil(max(target_partitions, min_partitions, 1)), *partition_keys
            )
            packed_df = partitioned_df.mapInArrow(
                _make_block_packer(layout, num_samples, seed), "block binary"
            )
            with _persist_temporarily(
                packed_df.rdd.map(lambda row: Block(*pickle.loads(row.block)))
            ) as blocks:
                yield blocks, layout

    def _model(
        self,
        kind: type,
        estimator: GBTRegressor | RandomForestRegressor,
        trees: Sequence[np.ndarray],
        tree_weights: Sequence[float],
        layout: Slots,
    ) -> Transformer:
        """Build an MLlib model via its save format, the only way it accepts pre-trained trees."""
        spark = self.rows.sparkSession
        params = {
            param.name: value for param, value in estimator.extractParamMap().items()
        }
        extra_metadata = {"numFeatures": layout.features, "numTrees": len(trees)}
        tree_metadata = _build_metadata_json(
            spark, "DecisionTreeRegressionModel", estimator.uid, {}
        )
        tree_metadata_cols = {
            "treeID": pa.array(range(len(trees)), pa.int32()),
            "metadata": [tree_metadata] * len(trees),
            "weights": pa.array(tree_weights, pa.float64()),
        }
        nodes_table = pa.concat_tables(
            _to_mllib_tree_table(tree_id, tree, layout)
            for tree_id, tree in enumerate(trees)
        )
        with scratch_folder(spark) as model_dir:
            metadata = _build_metadata_json(
                spark, kind.__name__, estimator.uid, params, **extra_metadata
            )
            files.create(spark, f"{model_dir}/metadata/part-00000", metadata)
            for name, table in (
                ("treesMetadata", pa.table(tree_metadata_cols)),
                ("data", nodes_table),
            ):
                spark.createDataFrame(table).coalesce(1).write.parquet(
                    f"{model_dir}/{name}"
                )
            return kind.read().session(spark).load(model_dir)


def _compute_bin_thresholds(
    ranges: Sequence[Sequence[float]], max_bins: int
) -> list[float]:
    """Return the midpoints between consecutive ``(low, high, weight)`` ranges.

    With more than ``max_bins`` ranges, only the midpoints nearest to the quantiles are kept.
    """
    thresholds = []
    cumulative_weight = 0
    bin_weight = sum(weight for *_, weight in ranges) / max_bins
    for (_, high, prev_weight), (low, _, weight) in pairwise(ranges):
        cumulative_weight += prev_weight
        should_split = len(
            ranges
        ) <= max_bins or cumulative_weight + weight / 2 > bin_weight * (
            len(thresholds) + 1
        )
        if should_split:
            thresholds.append(min(high / 2 + low / 2, math.nextafter(low, high)))
    return thresholds


def _build_bin_index_sql(
    column: str, thresholds: Sequence[float], offset: int = 0
) -> str:
    """Build SQL that counts the ``thresholds`` below the column's value by binary search."""
    if not thresholds:
        return str(offset)
    mid = len(thresholds) // 2
    lower_sql = _build_bin_index_sql(column, thresholds[:mid], offset)
    upper_sql = _build_bin_index_sql(column, thresholds[mid + 1 :], offset + mid + 1)
    return f"if(double(`{column}`) <= {thresholds[mid]!r}D, {lower_sql}, {upper_sql})"


def _make_block_packer(layout: Slots, num_samples: int, seed: int) -> Callable:
    """Return a function that packs a partition into one sorted block, with bootstrap weights."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (non_empty_batches := [batch for batch in batches if len(batch)]):
            return
        *slot_arrays, labels, counts = (
            c.to_numpy() for c in pa.Table.from_batches(non_empty_batches).columns
        )
        slots = np.array(
            [*slot_arrays, np.full(len(labels), layout.count - 1)], layout.dtype
        )
        order = np.lexsort([labels, *slots[::-1]])
        slots = slots.take(order, axis=1)
        labels = labels[order]
        counts = counts[order]
        weights = counts[None]
        if num_samples:
            rng = np.random.default_rng([0, seed, TaskContext.get().partitionId()])
            weights = rng.poisson(counts, (num_samples, len(counts)))
        block = slots, weights.astype(np.min_scalar_type(weights.max())), labels
        yield pa.record_batch({"block": [pickle.dumps(block)]})

    return pack_partition


def _make_gradient_mapper(
    weighted_trees: Sequence[tuple[np.ndarray, float]], layout: Slots, max_depth: int
) -> Callable[[Block], Block]:
    def with_pseudo_residuals(block: Block) -> Block:
        if not weighted_trees:
            return block
        predictors = [
            (
                weight * compute_node_predictions(tree),
                make_tree_traversal(tree, 0, layout, max_depth),
            )
            for tree, weight in weighted_trees
        ]

        def predict_chunk(chunk: slice) -> np.ndarray:
            slots = block.slots[:, chunk].astype(np.intp)
            return sum(
                node_values.take(traverse(slots))
                for node_values, traverse in predictors
            )

        predictions = np.concatenate([predict_chunk(chunk) for chunk in runs(block)])
        return block._replace(labels=2 * (block.labels - predictions))

    return with_pseudo_residuals


@contextmanager
def _persist_temporarily(blocks: RDD) -> Iterator[RDD]:
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def _extract_tree(nodes: np.ndarray, tree_id: int) -> np.ndarray:
    node_indexes = np.flatnonzero(nodes["tree"] == tree_id)
    tree_nodes = nodes[node_indexes]
    tree_nodes["left"] = np.searchsorted(node_indexes, tree_nodes["left"])
    return tree_nodes


def _to_mllib_tree_table(tree_id: int, tree: np.ndarray, layout: Slots) -> pa.Table:
    """Convert a tree to MLlib's save format.

    Impurities (variances) are left as NaN, because gains are computed without sums of squares.
    """
    is_split = tree["high"] >= 0
    nan_values = np.full(len(tree), np.nan)

    def mask_leaves(values: np.ndarray) -> np.ndarray:
        return np.where(is_split, values, -1).astype(np.int32)

    def make_struct(**fields) -> pa.StructArray:
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    thresholds = layout.threshold[tree["low"][is_split]]
    offsets = np.append(0, is_split.cumsum()).astype(np.int32)
    node_data = make_struct(
        id=np.arange(len(tree), dtype=np.int32),
        prediction=compute_node_predictions(tree),
        impurity=nan_values,
        impurityStats=np.column_stack(
            [tree["weight"], tree["total"], nan_values]
        ).tolist(),
        rawCount=tree["weight"].astype(np.int64),
        gain=np.where(is_split, tree["gain"], -1.0),
        leftChild=mask_leaves(tree["left"]),
        rightChild=mask_leaves(tree["left"] + 1),
        split=make_struct(
            featureIndex=mask_leaves(layout.feature[tree["low"]]),
            leftCategoriesOrThreshold=pa.ListArray.from_arrays(offsets, thresholds),
            numCategories=np.full(len(tree), -1, np.int32),
        ),
    )
    return pa.table(
        {"treeID": np.full(len(tree), tree_id, np.int32), "nodeData": node_data}
    )


def _build_metadata_json(
    spark: SparkSession, kind: str, uid: str, params: Mapping, **extra_metadata: int
) -> str:
    metadata = {
        "class": f"org.apache.spark.ml.regression.{kind}",
        "uid": uid,
        "timestamp": 0,
    }
    metadata |= {
        "sparkVersion": spark.version,
        "paramMap": params,
        "defaultParamMap": {},
    }
    return json.dumps(metadata | extra_metadata)
