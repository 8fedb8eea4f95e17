"""Squared-loss boosting of shallow trees on a large table, using residual histograms over all rows.

Each pass builds a histogram only for the smaller child of each new split; the sibling's is derived by
subtraction from the parent. The next tree's root histogram is derived from the previous tree's leaves. The
pass that counts those leaves also speculatively builds the histogram of the next root's likely child, which
saves a pass if the predicted split is right and does not affect the result otherwise.

The persisted residuals are updated periodically; trees added since then are applied on the fly during aggregation.

Each histogram bin is one complex number: the real part is the row count and the imaginary part the residual sum.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from tallycast.models.binned import NO_CUT, best_split
from tallycast.models.bins import PARTITION_STORAGE_LEVEL, BinnedRows
from tallycast.sources.folders import Folder
from tallycast.workspace import freeze_worker_gc

# Cap the number of residual updates, since each extends the lineage used to recompute a lost partition.
_MAX_UPDATES = 25
_MIN_TREES_PER_UPDATE = 8

# Maximum number of partial histograms per node that are merged in one reduce step.
_FAN_IN = 64
_COUNTED_ROWS = 24_000
_NODE_SCHEMA = "tree int, number int, value double, feature int, threshold double, left int, right int, removed double"

# The split conditions from the root to a node: a feature, a cut point, and whether the bin is above it.
Path = tuple[tuple[int, int, bool], ...]

# A tree's (feature, cut point) pairs, and a lookup table of its predictions by bit pattern of split outcomes.
Correction = tuple[list[tuple[int, int]], np.ndarray]


class Node(NamedTuple):
    """A tree node. A leaf adds ``value`` to the prediction; ``removed`` is a split's reduction in squared error."""

    tree: int
    number: int
    value: float
    feature: int = -1
    threshold: float = math.nan
    left: int = -1
    right: int = -1
    removed: float = 0.0


@dataclass(frozen=True)
class ShallowTrees:
    """An additive tree ensemble. The root of each tree is node 0."""

    n_features: int
    nodes: Sequence[Node]

    @classmethod
    def fit(
        cls, rows: BinnedRows, n_trees: int, learning_rate: float, depth: int
    ) -> "ShallowTrees":
        """Fit the ensemble. The first tree has weight 1, and later trees are scaled by the learning rate."""
        offsets = np.cumsum([0, *rows.sizes])
        update_interval = max(_MIN_TREES_PER_UPDATE, n_trees // _MAX_UPDATES)
        parts, pending, nodes, prefetched = rows.parts, [], [], {}

        def get_histograms(paths: list[Path]) -> dict[Path, np.ndarray]:
            return (
                prefetched
                if paths == list(prefetched)
                else _aggregate_histograms(parts, offsets, pending, paths)[0]
            )

        try:
            root = get_histograms([()])[()]
            for tree in range(n_trees):
                histograms, estimated_paths = _build_tree_histograms(
                    get_histograms, root, offsets, depth
                )
                tree_nodes = _build_tree_nodes(
                    tree, histograms, learning_rate if tree else 1.0, rows.thresholds
                )
                leaves = {
                    path: node.value
                    for path, node in zip(histograms, tree_nodes)
                    if node.left < 0
                }
                nodes += tree_nodes
                pending.append(_build_correction(leaves))

                previous_parts, prefetch_paths = parts, _get_smaller_child_paths(
                    {(): _compute_next_root_histogram(histograms, leaves)}, 0, offsets
                )
                if len(pending) == update_interval:
                    parts = parts.map(partial(_update_residuals, pending)).persist(
                        PARTITION_STORAGE_LEVEL
                    )
                    # Recompute the root histogram so that rounding errors do not accumulate.
                    pending, prefetch_paths = [], [*prefetch_paths, ()]
                prefetched, leaf_counts = _aggregate_histograms(
                    parts, offsets, pending, prefetch_paths, estimated_paths
                )
                root = prefetched.pop(
                    (),
                    _compute_next_root_histogram(
                        _add_sibling_histograms(histograms, leaf_counts), leaves
                    ),
                )
                if previous_parts is not parts:
                    previous_parts.unpersist()
        finally:
            parts.unpersist()
        return cls(len(rows.sizes), nodes)

    @property
    def removed_errors(self) -> dict[int, float]:
        """The total split gain (reduction in squared error) per feature."""
        return {
            i: sum(node.removed for node in self.nodes if node.feature == i)
            for i in range(self.n_features)
        }

    def save(self, folder: Folder) -> None:
        rows = ((self.n_features, *node) for node in self.nodes)
        folder.write_rows("nodes", rows, f"n_features int, {_NODE_SCHEMA}")

    @classmethod
    def load(cls, folder: Folder) -> "ShallowTrees":
        rows = folder.read_rows("nodes")
        return cls(rows[0].n_features, [Node(*row[1:]) for row in rows])


def _build_tree_histograms(
    count: Callable, root: np.ndarray, offsets: np.ndarray, depth: int
) -> tuple[dict[Path, np.ndarray], list[Path]]:
    """Grow a tree greedily; return its node histograms, parents first, and the last level's smaller-child paths.

    The last level's histograms are estimates with exact totals, which is enough to build the tree.
    """
    histograms, child_paths = {(): root}, []
    for level in range(depth):
        if not (child_paths := _get_smaller_child_paths(histograms, level, offsets)):
            break
        children = (
            count(child_paths)
            if level + 1 < depth
            else {
                path: _estimate_child_histogram(histograms, path, offsets)
                for path in child_paths
            }
        )
        histograms = _add_sibling_histograms(histograms, children)
    return histograms, child_paths


def _get_smaller_child_paths(
    histograms: dict[Path, np.ndarray], level: int, offsets: np.ndarray
) -> list[Path]:
    features = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    splits = {
        path: best_split(hist, offsets, features)
        for path, hist in histograms.items()
        if len(path) == level
    }
    return [
        (*path, (split["feature"], split["cut"], split["right_is_smaller"]))
        for path, split in splits.items()
        if split["cut"] != NO_CUT
    ]


def _estimate_child_histogram(
    histograms: dict[Path, np.ndarray], path: Path, offsets: np.ndarray
) -> np.ndarray:
    """Estimate a child's histogram, assuming the other features are independent of the parent's split feature."""
    parent, (feature, cut, is_above) = histograms[path[:-1]], path[-1]
    feature_slice = slice(offsets[feature], offsets[feature + 1])
    feature_hist = parent[feature_slice] * (
        (np.arange(len(parent[feature_slice])) > cut) == is_above
    )
    child = parent.real * feature_hist.sum() / parent[feature_slice].real.sum()
    child[feature_slice] = feature_hist
    return child


def _add_sibling_histograms(
    histograms: dict[Path, np.ndarray], children: dict[Path, np.ndarray]
) -> dict[Path, np.ndarray]:
    for path, hist in children.items():
        parent, (feature, cut, is_above) = path[:-1], path[-1]
        sibling_hist = histograms[parent] - hist
        sibling_hist[sibling_hist.real == 0] = 0
        histograms = histograms | {
            path: hist,
            (*parent, (feature, cut, not is_above)): sibling_hist,
        }
    return histograms


def _compute_next_root_histogram(
    histograms: dict[Path, np.ndarray], leaves: dict[Path, float]
) -> np.ndarray:
    return histograms[()] - 1j * sum(
        value * histograms[path].real for path, value in leaves.items()
    )


def _build_tree_nodes(
    tree: int,
    histograms: dict[Path, np.ndarray],
    weight: float,
    thresholds: Sequence[np.ndarray],
) -> list[Node]:
    """Build a tree's nodes from their histograms. A tree weight r scales each split's gain by r (2 - r)."""
    totals = {
        path: complex(hist[: len(thresholds[0]) + 1].sum())
        for path, hist in histograms.items()
    }
    means = {path: total.imag / total.real for path, total in totals.items()}
    nodes = {
        path: Node(tree, node_id, weight * mean)
        for node_id, (path, mean) in enumerate(means.items())
    }
    for path, (feature, cut) in {
        child[:-1]: child[-1][:2] for child in histograms if child
    }.items():
        left, right = ((*path, (feature, cut, is_above)) for is_above in (False, True))
        gain = (
            totals[left].real
            * totals[right].real
            / totals[path].real
            * (means[left] - means[right]) ** 2
        )
        split = (
            feature,
            float(thresholds[feature][cut]),
            nodes[left].number,
            nodes[right].number,
        )
        nodes[path] = Node(*nodes[path][:3], *split, weight * (2 - weight) * gain)
    return list(nodes.values())


def _build_correction(leaves: dict[Path, float]) -> Correction:
    cuts = sorted({condition[:2] for path in leaves for condition in path})
    values = np.zeros([2] * len(cuts))
    for path, value in leaves.items():
        outcomes = {condition[:2]: int(condition[2]) for condition in path}
        values[tuple(outcomes.get(cut, slice(None)) for cut in cuts)] = value
    return cuts, values.reshape(-1)


def _apply_corrections(
    pending: list[Correction], bins: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    residuals = residuals.copy()
    for cuts, values in pending:
        bit_pattern = np.zeros(len(residuals), np.min_scalar_type(len(values) - 1))
        for feature, cut in cuts:
            bit_pattern += bit_pattern
            bit_pattern += (bins[feature] > cut).view(np.uint8)
        residuals -= values.take(bit_pattern, mode="wrap")
    return residuals


def _update_residuals(pending: list[Correction], rows: tuple) -> tuple:
    bins, residuals = rows
    return bins, _apply_corrections(pending, bins, residuals)


def _aggregate_histograms(
    parts: RDD,
    offsets: np.ndarray,
    pending: list[Correction],
    paths: list[Path],
    count_only_paths: Sequence[Path] = (),
) -> tuple[dict[Path, np.ndarray], dict[Path, np.ndarray]]:
    """Compute residual histograms for ``paths`` and count histograms for ``count_only_paths`` in one pass.

    Partitions are summed in a fixed order so that floating-point rounding is deterministic.
    """

    def aggregate_partition(
        partition_id: int, content: Iterable[tuple]
    ) -> Iterator[tuple]:
        freeze_worker_gc()
        yield partition_id, _compute_partition_histograms(
            offsets, pending, paths, count_only_paths, content
        )

    def merge_histograms(indexed_histograms: Iterable[tuple]) -> np.ndarray:
        return sum(
            hist for _, hist in sorted(indexed_histograms, key=lambda item: item[0])
        )

    partials = parts.mapPartitionsWithIndex(aggregate_partition)
    while (n_partitions := partials.getNumPartitions()) > _FAN_IN:
        partials = partials.groupBy(
            lambda item: item[0] // _FAN_IN, math.ceil(n_partitions / _FAN_IN)
        ).mapValues(merge_histograms)
    histograms = merge_histograms(partials.collect())
    return dict(zip(paths, histograms)), dict(
        zip(count_only_paths, histograms[len(paths) :])
    )


def _compute_partition_histograms(
    offsets: np.ndarray,
    pending: list[Correction],
    paths: list[Path],
    count_only_paths: Sequence[Path],
    content: Iterable[tuple],
) -> np.ndarray:
    histograms = np.zeros((len(paths) + len(count_only_paths), offsets[-1]), complex)
    for node, (bins, *residuals) in _iter_node_batches(
        paths, count_only_paths, content
    ):
        increments = (
            1 + 1j * _apply_corrections(pending, bins, *residuals)
            if residuals
            else None
        )
        for feature_bins, (start, stop) in zip(bins, pairwise(offsets)):
            if increments is None:
                histograms[node, start:stop] += np.bincount(
                    feature_bins, minlength=stop - start
                )
            else:
                np.add.at(histograms[node, start:stop], feature_bins, increments)
    return histograms


def _iter_node_batches(
    paths: list[Path], count_only_paths: Sequence[Path], content: Iterable[tuple]
) -> Iterator[tuple[int, Iterable]]:
    """Yield (node index, row batch) pairs. Rows of small nodes are buffered across input batches."""
    buffers = {}
    for bins, residuals in content:
        for node, path in enumerate([*paths, *count_only_paths]):
            in_node = np.ones(len(residuals), bool)
            for feature, cut, is_above in path:
                in_node &= bins[feature] > cut if is_above else bins[feature] <= cut
            row_indices, arrays = np.flatnonzero(in_node), (
                (bins, residuals) if node < len(paths) else (bins,)
            )
            buffers.setdefault(node, []).append(
                [array.take(row_indices, axis=-1, mode="wrap") for array in arrays]
            )
            if sum(chunk[0].shape[1] for chunk in buffers[node]) >= _COUNTED_ROWS:
                yield node, map(np.hstack, zip(*buffers.pop(node)))
    for node, chunks in buffers.items():
        yield node, map(np.hstack, zip(*chunks))
