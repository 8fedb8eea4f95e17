"""Gradient-boosted trees over candidate features, calibrated and compiled to SQL.

Candidates are generated and labelled in Spark. The trees are fitted on a bounded sample and are small
enough to compile into a single SQL expression, so inference runs directly on the executors.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.documents import sanitize_text
from tallycast.llm.pii.candidates import GENERATORS, generate_candidates

MAX_CANDIDATES = 50_000

# One in this many texts is held out from training to calibrate scores and tune the thresholds.
_CALIBRATION_MODULUS = 3
_LEAF_PENALTY = 1.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Detector:
    """A calibrated tree ensemble that classifies PII candidates.

    Each tree is a leaf value or ``[feature, split_value, left, right]``, where ``left`` applies when
    ``feature <= split_value``. The PII probability is ``sigmoid(slope * sum of trees + intercept)``.
    A candidate is accepted if its probability meets its generator's threshold.
    """

    trees: list
    slope: float
    intercept: float
    thresholds: list[float]

    def probability_sql(self, features_col: str) -> str:
        """Return a SQL expression that computes the PII probability from the struct ``features_col``."""

        def compile_tree(tree) -> str:
            if not isinstance(tree, list):
                return f"{tree!r}D"
            feature_name, split_value, left, right = tree
            return f"if({features_col}.{feature_name} <= {split_value}, {compile_tree(left)}, {compile_tree(right)})"

        margin = f"aggregate(array({', '.join(map(compile_tree, self.trees))}), 0D, (sum, leaf) -> sum + leaf)"
        return f"1 / (1 + exp(-({self.slope!r}D * {margin} + {self.intercept!r}D)))"

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> "Detector":
        return cls(**json.loads(json_str))


def fit_detector(
    annotated: DataFrame,
    max_candidates: int = MAX_CANDIDATES,
    n_trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.3,
    false_negative_cost: float = 2.0,
) -> Detector:
    """Fit a detector on texts annotated with PII ``spans``, given as structs of ``start`` and ``end``.

    A candidate is positive if its intersection over union (IoU) with an annotated span is at least 0.8.
    Up to ``max_candidates`` are sampled by hash. Each generator's threshold minimises the held-out cost,
    where a false negative costs ``false_negative_cost`` and a false positive costs 1. Null texts and span
    arrays are treated as empty.
    """
    sample = (
        _label_candidates(annotated)
        .orderBy("draw", "features", "label")
        .take(max_candidates)
    )
    held_out = np.array([row.held_out for row in sample], bool)
    labels = np.array([row.label for row in sample], float)
    if any(len(np.unique(labels[mask])) < 2 for mask in (held_out, ~held_out)):
        raise ValueError(
            "Fitting a detector needs more texts, with both personal and other candidates."
        )
    feature_names = list(sample[0].features.asDict())
    features = np.array([row.features for row in sample], np.int64)

    trees, margins = [], np.zeros(len(sample))
    for _ in range(n_trees):
        probability = _sigmoid(margins)
        # Held-out rows have zero weight, so they are scored without affecting the fit.
        derivatives = (
            np.array([labels - probability, probability * (1 - probability)])
            * ~held_out
        )
        tree, predictions = _grow_tree(
            features, feature_names, derivatives, max_depth, learning_rate
        )
        trees.append(tree)
        margins += predictions

    slope, intercept = _fit_platt_scaling(margins[held_out], labels[held_out])
    probability, generator_ids = (
        _sigmoid(slope * margins + intercept),
        features[:, feature_names.index("generator")],
    )
    generator_masks = (
        held_out & (generator_ids == generator_id)
        for generator_id in range(len(GENERATORS))
    )
    thresholds = [
        _find_min_cost_threshold(probability[mask], labels[mask], false_negative_cost)
        for mask in generator_masks
    ]
    return Detector(trees, slope, intercept, thresholds)


def _label_candidates(annotated: DataFrame) -> DataFrame:
    def meets_iou_threshold(span: Column) -> Column:
        intersection = F.least("end", span["end"]) - F.greatest("start", span["start"])
        return intersection >= 0.8 * (
            F.greatest("end", span["end"]) - F.least("start", span["start"])
        )

    texts = annotated.select(sanitize_text().alias("text"), "spans")
    return texts.select("*", F.inline(generate_candidates(F.col("text")))).select(
        "features",
        F.coalesce(F.exists("spans", meets_iou_threshold), F.lit(False)).alias("label"),
        (F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_MODULUS)) == 0).alias(
            "held_out"
        ),
        F.xxhash64("text", "start", "generator").alias("draw"),
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _grow_tree(
    features: np.ndarray,
    feature_names: list[str],
    derivatives: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> tuple:
    """Greedily fit a second-order tree to residuals and Hessians; return it and its per-row predictions."""
    residual, hessian = derivatives.sum(axis=1)
    best_gain = residual**2 / (hessian + _LEAF_PENALTY) + 1e-6
    best_split = None
    for feature_index in range(len(feature_names) if max_depth else 0):
        split_values, bin_indices = np.unique(
            features[:, feature_index], return_inverse=True
        )
        left_residual, left_hessian = (
            np.cumsum(np.bincount(bin_indices, values)) for values in derivatives
        )
        gains = left_residual**2 / (left_hessian + _LEAF_PENALTY)
        gains += (residual - left_residual) ** 2 / (
            hessian - left_hessian + _LEAF_PENALTY
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature_index, int(split_values[gains.argmax()]))
    if best_split is None:
        leaf = float(learning_rate * residual / (hessian + _LEAF_PENALTY))
        return leaf, np.full(len(features), leaf)

    feature_index, split_value = best_split
    tree = [feature_names[feature_index], split_value]
    predictions = np.empty(len(features))
    for mask in (
        features[:, feature_index] <= split_value,
        features[:, feature_index] > split_value,
    ):
        subtree, predictions[mask] = _grow_tree(
            features[mask],
            feature_names,
            derivatives[:, mask],
            max_depth - 1,
            learning_rate,
        )
        tree.append(subtree)
    return tree, predictions


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Smoothed targets keep them finite on separable scores."""
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probability = _sigmoid(design @ weights)
        hessian = design.T * (probability * (1 - probability)) @ design + 1e-6 * np.eye(
            2
        )
        weights += np.linalg.solve(hessian, design.T @ (targets - probability))
    return float(weights[0]), float(weights[1])


def _find_min_cost_threshold(
    probability: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the optimum under perfect calibration."""
    bayes_threshold = 1 / (1 + false_negative_cost)
    thresholds = np.array(
        sorted(
            [bayes_threshold, *np.linspace(0.02, 0.98, 49)],
            key=lambda threshold: abs(threshold - bayes_threshold),
        )
    )
    predictions = probability >= thresholds[:, None]
    return float(
        thresholds[
            np.argmin(
                predictions @ (1 - labels)
                + false_negative_cost * (~predictions @ labels)
            )
        ]
    )
