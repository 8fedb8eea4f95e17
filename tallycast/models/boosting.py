"""Gradient boosting (Friedman, 2001), fitted by MLlib or, for shallow regressions on large tables, from histograms.

Every tree is grown greedily on the current residuals of all training rows. MLlib initialises from its first
tree at full weight rather than from the mean, so the loss falls faster in early iterations than when
shrinkage applies to every tree. The learning rate applies to all later trees.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.models.bins import LARGE_TABLE_ROWS, binned_rows
from tallycast.models.residuals import Node, ShallowTrees
from tallycast.models.training import (
    THRESHOLD_BINS,
    read_model_nodes,
    prepare_training_data,
)
from tallycast.operators.splits import SEED
from tallycast.sources.folders import Folder
from tallycast.workspace import cached, spread

SQUARED, LOGISTIC = "squared", "logistic"

# MLlib fits later trees to the gradient of the squared error, which is twice the residual.
_GRADIENT_PER_RESIDUAL = 2
_SCORE_COLUMNS = {
    "predictionCol": "_prediction",
    "probabilityCol": "_chances",
    "rawPredictionCol": "_margins",
}
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, gain: double, rawCount: bigint, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)

# Up to this depth, a tree's leaf bitmask fits in one byte. The batch size, in bytes, fits in the CPU cache.
_MAX_MASK_DEPTH = 3
_MASK_BATCH_SIZE = 2**15

# Shallow trees have small histograms, so their binned rows can be spread over many partitions.
_PART_ROWS = 40_000


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters: number of trees, learning rate and maximum tree depth.

    Split thresholds are chosen from ``n_bins`` quantiles of each feature.
    """

    n_trees: int
    learning_rate: float
    max_depth: int = 3
    n_bins: int = THRESHOLD_BINS

    def __post_init__(self):
        if (
            min(self.n_trees, self.max_depth, self.n_bins - 1) < 1
            or not 0 < self.learning_rate <= 1
        ):
            raise ValueError(
                f"Boosting needs a tree, a level, two bins and a rate within (0, 1]: {self}"
            )


@dataclass(frozen=True)
class BoostedModel:
    """Predicts a numeric value under squared loss, or the probability of class 1 under logistic loss."""

    fitted: GBTRegressionModel | GBTClassificationModel | ShallowTrees

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        id_column: str,
        features: Column,
        label: str,
        boosting: Boosting,
        loss: str = SQUARED,
    ) -> "BoostedModel":
        n_rows = df.count()
        target = F.col(label).cast("double")
        if (
            n_rows > LARGE_TABLE_ROWS
            and loss == SQUARED
            and boosting.max_depth <= _MAX_MASK_DEPTH
        ):
            with binned_rows(
                df, [id_column], features, target, boosting.n_bins, n_rows, _PART_ROWS
            ) as train:
                return cls(
                    ShallowTrees.fit(
                        train,
                        boosting.n_trees,
                        boosting.learning_rate,
                        boosting.max_depth,
                    )
                )
        estimator = (GBTRegressor if loss == SQUARED else GBTClassifier)(
            lossType=loss,
            maxIter=boosting.n_trees,
            stepSize=boosting.learning_rate
            / (_GRADIENT_PER_RESIDUAL if loss == SQUARED else 1),
            maxDepth=boosting.max_depth,
            maxBins=boosting.n_bins,
            seed=SEED,
        )
        with cached(
            prepare_training_data(
                df, [id_column], features, n_rows=n_rows, label=target
            )
        ) as train:
            return cls(estimator.fit(train))

    def predict(
        self, df: DataFrame, features: Column, output: str = "predicted"
    ) -> DataFrame:
        """Add an ``output`` column with the prediction for the ``features`` array."""
        model = self.fitted
        if self._masks:
            return df.withColumn(output, self._masks.value(features))
        param_map = {
            model.getParam(key): name
            for key, name in _SCORE_COLUMNS.items()
            if model.hasParam(key)
        }
        scored_df = model.transform(
            df.withColumn("features", array_to_vector(features)), param_map
        )
        is_classifier = isinstance(model, GBTClassificationModel)
        prediction = (
            vector_to_array(F.col("_chances"))[1]
            if is_classifier
            else F.col("_prediction")
        )
        return scored_df.withColumn(output, prediction).drop(
            "features", *param_map.values()
        )

    @property
    def swap_effects(self) -> Callable[[Column, Column], Column] | None:
        """The ``LeafMasks.swap_effects`` fast path for a shallow regression, or None for other models."""
        return self._masks.swap_effects if self._masks else None

    def staged_losses(self, df: DataFrame, features: Column, label: str) -> list[float]:
        """Return a regression's mean squared error after each boosting iteration, in one pass over ``df``."""
        if isinstance(self.fitted, ShallowTrees):
            return self._masks.staged_losses(spread(df), features, label)
        eval_df = df.select(
            array_to_vector(features).alias("features"),
            F.col(label).cast("double").alias("label"),
        )
        return list(self.fitted.evaluateEachIteration(eval_df, SQUARED))

    def importances(
        self, spark: SparkSession, feature_names: Sequence[str]
    ) -> dict[str, float]:
        """Return each feature's share of a regression's total split gain, or all zeros if there are no splits.

        Gain is the reduction in squared error. A learning rate r scales a tree's gain by r (2 - r).
        """
        if isinstance(self.fitted, ShallowTrees):
            gains = self.fitted.removed_errors
        else:
            rate = self.fitted.getStepSize() * _GRADIENT_PER_RESIDUAL
            gain_scale = F.when(F.col("treeID") == 0, 1.0).otherwise(
                rate * (2 - rate) / _GRADIENT_PER_RESIDUAL**2
            )
            nodes_df = read_model_nodes(spark, self.fitted, _NODE_SCHEMA).select(
                "treeID", "nodeData.*"
            )
            splits_by_feature = nodes_df.filter(F.col("gain") > 0).groupBy(
                "split.featureIndex"
            )
            gains = dict(
                splits_by_feature.agg(
                    F.sum(gain_scale * F.col("gain") * F.col("rawCount"))
                ).collect()
            )
        total_gain = sum(gains.values()) or 1.0
        return {
            name: gains.get(index, 0.0) / total_gain
            for index, name in enumerate(feature_names)
        }

    def save(self, folder: Folder) -> None:
        """Save the model. The MLlib pipeline is empty if the trees were fitted from histograms."""
        is_histogram_based = isinstance(self.fitted, ShallowTrees)
        if is_histogram_based:
            self.fitted.save(folder)
        folder.write_model(
            "trees", PipelineModel([] if is_histogram_based else [self.fitted])
        )

    @classmethod
    def load(cls, folder: Folder) -> "BoostedModel":
        stages = PipelineModel.load(folder.path_of("trees")).stages
        return cls(stages[0] if stages else ShallowTrees.load(folder))

    @cached_property
    def _masks(self) -> "LeafMasks | None":
        model = self.fitted
        if (
            isinstance(model, GBTRegressionModel)
            and model.getMaxDepth() <= _MAX_MASK_DEPTH
        ):
            model = _as_shallow_trees(model)
        return (
            LeafMasks.of(model.nodes, model.n_features)
            if isinstance(model, ShallowTrees)
            else None
        )


def _as_shallow_trees(model: GBTRegressionModel) -> ShallowTrees:
    weights, nodes = model.treeWeights, []
    for tree, node in read_model_nodes(
        SparkSession.active(), model, _NODE_SCHEMA
    ).collect():
        feature, threshold = node.split
        split = (
            (feature, *threshold, node.leftChild, node.rightChild)
            if node.leftChild >= 0
            else ()
        )
        nodes.append(Node(tree, node.id, weights[tree] * node.prediction, *split))
    return ShallowTrees(model.numFeatures, nodes)


@dataclass(frozen=True)
class LeafMasks:
    """Bitmask lookup tables that score shallow trees without traversal (QuickScorer; Lucchese et al., 2015).

    ``reachable[feature][n]`` holds a one-byte mask per tree, marking the leaves a row can reach if that
    feature exceeds n of its ``thresholds``. ANDing the masks of all features leaves one bit set: the row's leaf.
    """

    n_features: int
    thresholds: dict[int, np.ndarray]
    reachable: dict[int, np.ndarray]
    leaves: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, nodes: Sequence[Node], n_features: int) -> "LeafMasks":
        nodes_by_id = {(node.tree, node.number): node for node in nodes}
        splits_by_feature = {}
        n_trees = max(tree for tree, _ in nodes_by_id) + 1
        for node in nodes:
            if node.left >= 0:
                splits_by_feature.setdefault(node.feature, []).append(node.threshold)
        thresholds = {
            feature: np.unique(edges) for feature, edges in splits_by_feature.items()
        }
        reachable = {
            feature: np.full((len(edges) + 1, n_trees), 255, np.uint8)
            for feature, edges in thresholds.items()
        }
        values = np.zeros((n_trees, 2**_MAX_MASK_DEPTH))

        def build_subtree_mask(tree: int, node_id: int = 0, first_leaf: int = 0) -> int:
            node = nodes_by_id[tree, node_id]
            if node.left < 0:
                values[tree, first_leaf] = node.value
                return 1 << first_leaf
            left_mask = build_subtree_mask(tree, node.left, first_leaf)
            right_mask = build_subtree_mask(tree, node.right, left_mask.bit_length())
            first_right_bin = (
                np.searchsorted(thresholds[node.feature], node.threshold) + 1
            )
            reachable[node.feature][:first_right_bin, tree] &= 255 - right_mask
            reachable[node.feature][first_right_bin:, tree] &= 255 - left_mask
            return left_mask | right_mask

        leaves = np.array(
            [build_subtree_mask(tree) for tree in range(n_trees)], np.uint8
        )
        return cls(n_features, thresholds, reachable, leaves, values)

    def value(self, features: Column) -> Column:
        """Return the weighted sum of the tree predictions for the ``features`` array."""

        @F.arrow_udf("double")
        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                predictions = np.empty(len(batch))
                for rows, tree_predictions in self._by_tree(batch):
                    predictions[rows] = tree_predictions.sum(axis=-1)
                yield pa.array(predictions)

        return predict_batches(features.cast("array<double>"))

    def staged_losses(self, df: DataFrame, features: Column, label: str) -> list[float]:
        """Return the mean squared error after each boosting iteration."""

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sse, n_rows = np.zeros(len(self.leaves)), 0
            for batch in batches:
                errors = -batch["label"].to_numpy()
                n_rows = n_rows + len(batch)
                for tree, leaf_indices in enumerate(
                    self._leaf_numbers(batch["features"])
                ):
                    errors += self.values[tree].take(leaf_indices, mode="wrap")
                    sse[tree] += np.einsum("i,i", errors, errors)
            yield pa.record_batch(
                {"tree": range(len(sse)), "squares": sse, "n_rows": [n_rows] * len(sse)}
            )

        eval_df = df.select(
            features.cast("array<double>"), F.col(label).cast("double")
        ).toDF("features", "label")
        partial_sums_df = eval_df.mapInArrow(
            sum_squared_errors, "tree bigint, squares double, n_rows bigint"
        )
        losses_df = partial_sums_df.groupBy("tree").agg(
            F.try_divide(F.sum("squares"), F.sum("n_rows"))
        )
        return [loss for _, loss in sorted(losses_df.collect())]

    def swap_effects(self, features: Column, replacement: Column) -> Column:
        """Return, per feature, the change in prediction when only that feature is taken from ``replacement``.

        With the other features fixed, the prediction is a step function of that feature. Consecutive rows
        with equal ``features`` share these functions, so each additional replacement array costs only lookups.
        """

        @F.arrow_udf("array<double>")
        def compute_effects(
            feature_batch: pa.Array, replacement_batch: pa.Array
        ) -> pa.Array:
            points = self._points(feature_batch)
            new_bins = self._bins(self._points(replacement_batch))
            is_run_start = np.append(True, (points[1:] != points[:-1]).any(axis=1))
            run_ids = is_run_start.cumsum() - 1
            bins = self._bins(points[is_run_start])
            effects = np.zeros(points.shape)
            for feature, old_bins in bins.items():
                step_values = self._step_functions(bins, feature)
                effects[:, feature] = (
                    step_values[run_ids, new_bins[feature]]
                    - step_values[run_ids, old_bins[run_ids]]
                )
            offsets = np.arange(len(points) + 1, dtype=np.int32) * self.n_features
            return pa.ListArray.from_arrays(offsets, effects.reshape(-1))

        return compute_effects(
            features.cast("array<double>"), replacement.cast("array<double>")
        )

    def _step_functions(self, bins: dict[int, np.ndarray], feature: int) -> np.ndarray:
        """Return each row's prediction for every bin of ``feature``, relative to the first bin."""
        reachable = self.reachable[feature]
        cuts, trees = np.nonzero(reachable[1:] != reachable[:-1])
        below = reachable[cuts, trees]
        above = reachable[cuts + 1, trees]
        offsets = trees * self.values.shape[1]
        cuts, cut_starts = np.unique(cuts, return_index=True)
        deltas = np.zeros((len(bins[feature]), len(reachable)))
        for rows, masks in self._reached(
            {i: bin_ids for i, bin_ids in bins.items() if i != feature}, len(deltas)
        ):
            masks = masks.take(trees, axis=-1, mode="wrap")
            split_deltas = self._leaf_values(
                masks & above, offsets
            ) - self._leaf_values(masks & below, offsets)
            deltas[rows, cuts + 1] = np.add.reduceat(split_deltas, cut_starts, axis=-1)
        return deltas.cumsum(axis=1)

    def _points(self, batch: pa.Array) -> np.ndarray:
        return (
            batch.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), self.n_features)
        )

    def _bins(self, points: np.ndarray) -> dict[int, np.ndarray]:
        return {
            feature: np.searchsorted(edges, points[:, feature])
            for feature, edges in self.thresholds.items()
        }

    def _reached(
        self, bins: dict[int, np.ndarray], n_rows: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield row slices with per-tree bitmasks of the leaves reachable given the features in ``bins``."""
        batch_size = _MASK_BATCH_SIZE // len(self.leaves) + 1
        for rows in (
            slice(start, start + batch_size) for start in range(0, n_rows, batch_size)
        ):
            masks = self.leaves
            for feature, bin_ids in bins.items():
                masks = masks & self.reachable[feature].take(bin_ids[rows], axis=0)
            yield rows, masks

    def _leaf_numbers(self, batch: pa.Array) -> np.ndarray:
        """Return each row's leaf index in every tree, with shape (n_trees, n_rows)."""
        leaf_indices = np.empty((len(self.leaves), len(batch)), np.uint8)
        for rows, masks in self._reached(self._bins(self._points(batch)), len(batch)):
            leaf_indices.T[rows] = np.bitwise_count(masks - 1)
        return leaf_indices

    def _leaf_values(self, masks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self.values.take(offsets + np.bitwise_count(masks - 1), mode="wrap")

    def _by_tree(self, batch: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        offsets = np.arange(len(self.values)) * self.values.shape[1]
        for rows, masks in self._reached(self._bins(self._points(batch)), len(batch)):
            yield rows, self._leaf_values(masks, offsets)
