"""Nearest neighbours by Euclidean distance, without comparing all pairs.

Candidates are split at their quantiles, one axis at a time, into cells of bounded size: a k-d tree
(Friedman, Bentley and Finkel, 1977) with one table per level. Each query first searches its own
cell to get an upper bound on the distance to its neighbours, then searches only the other cells
within that radius. Cells adapt to the data, so dense clusters and outliers cost about the same.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallycast.functions.numeric import sum_columns
from tallycast.operators.columns import quoted_col
from tallycast.operators.lookup import Lookup
from tallycast.workspace import materialize, get_compute_partition_count

CELL_SIZE = 2048
QUERIES_PER_GROUP = 20_000

_FAN_OUT = 8
_QUANTILE_ACCURACY = 200
_SPLIT_SAMPLE_SIZE = 256
_DISTANCES_PER_BLOCK = 65_536
_ROUNDING_FACTOR = 1 + 1e-12


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    id_column: str,
    features: Sequence[str],
    k: int = 3,
    *,
    label: str | None = None,
    exclude_self: bool = False,
    slack: float = 1.0,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return the ``k`` nearest candidates for each query, breaking ties by the smaller id.

    Both tables need unique ids and finite features. The result has the query's id,
    ``neighbour_rank``, ``neighbour_id``, ``distance`` and, given a ``label``, ``neighbour_label``.

    A ``slack`` of 1 gives an exact search. A larger value prunes cells that could reduce a
    neighbour's distance by at most that factor (Arya and Mount, 1993), which avoids most cell
    searches on high-dimensional data.
    """
    axes = [f"x{index}" for index in range(len(features))]
    feature_cols = [
        quoted_col(name).cast("double").alias(axis)
        for name, axis in zip(features, axes)
    ]
    label_cols = [quoted_col(label).alias("neighbour_label")] if label else []
    candidate_points = candidates.select(
        quoted_col(id_column).alias("neighbour_id"), *label_cols, *feature_cols
    )
    query_points = queries.select(
        quoted_col(id_column).alias("query_id"), *feature_cols
    )

    # Queries with identical coordinates share one search, so fetch an extra neighbour in case a
    # self-match has to be dropped.
    n_neighbours = k + 1 if exclude_self else k
    cells = _CellIndex(
        _limit_duplicate_points(candidate_points, axes, n_neighbours),
        axes,
        max(cell_size, n_neighbours),
    )
    distinct_queries = (
        query_points.select(axes).distinct().filter(F.lit(not cells.points.isEmpty()))
    )
    neighbour_lookup = Lookup.of(
        _find_nearest_points(distinct_queries, cells, n_neighbours, slack), axes
    )
    neighbours = F.col("found")
    if exclude_self:
        neighbours = F.slice(
            F.filter(neighbours, lambda x: x.neighbour_id != F.col("query_id")), 1, k
        )
    ranked = neighbour_lookup.attach(query_points, "inner").select(
        "query_id", F.posexplode(neighbours).alias("at", "one")
    )
    return ranked.select(
        F.col("query_id").alias(id_column),
        (F.col("at") + 1).alias("neighbour_rank"),
        *(
            f"one.{name}"
            for name in [*candidate_points.drop(*axes).columns, "distance"]
        ),
    )


def classify_by_neighbours(
    queries: DataFrame,
    examples: DataFrame,
    id_column: str,
    features: Sequence[str],
    label: str,
    k: int = 3,
) -> DataFrame:
    """Return each query's ``predicted`` label and its ``votes`` among the ``k`` nearest examples.

    Ties are broken by the smaller label.
    """
    neighbours = nearest_neighbours(
        queries, examples, id_column, features, k, label=label
    )
    vote_counts = neighbours.groupBy(id_column, "neighbour_label").count()
    return vote_counts.groupBy(id_column).agg(
        F.min_by("neighbour_label", F.struct(-F.col("count"), "neighbour_label")).alias(
            "predicted"
        ),
        F.max("count").cast("int").alias("votes"),
    )


def _limit_duplicate_points(
    points: DataFrame, axes: list[str], max_copies: int
) -> DataFrame:
    """Keep the ``max_copies`` smallest ids among identical points, as only those can win a tie.

    Spark applies the limit in each task before the shuffle, so heavily duplicated points stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*axes).orderBy("neighbour_id"))
    return (
        points.withColumn("copy_no", row_number)
        .filter(F.col("copy_no") <= max_copies)
        .drop("copy_no")
    )


class _CellIndex:
    """A k-d tree storing each point's ``cell`` and a table of bounding boxes and splits per level.

    A cell's id is its path of slice indices from the root. A cell within the size limit is not
    split and carries over to the next level as its own slice 0.
    """

    def __init__(self, points: DataFrame, axes: list[str], cell_size: int):
        self.axes = axes
        self.points = _assign_root_cell(points)
        self.levels = [self._describe(cell_size)]
        while not self.levels[-1].table.filter(F.size("cuts") > 0).isEmpty():
            assigned = self.levels[-1].attach(self.points)
            assigned = assigned.withColumn(
                "cell", _child_cell_id(_slice_index(self._on_axis()))
            )
            self.points = materialize(assigned.select(self.points.columns))
            self.levels.append(self._describe(cell_size))

    def locate(self, queries: DataFrame, min_points: int) -> DataFrame:
        """Add each query's ``cell`` and ``reach``, a squared radius covering at least ``min_points``."""
        rows = _assign_root_cell(queries).withColumn("reach", F.lit(float("inf")))
        max_sq_distance = self._squared(
            lambda x, low, high: F.greatest(x - low, high - x)
        )
        sq_radius = F.least(
            "reach", F.when(F.col("n_points") >= min_points, max_sq_distance)
        )
        child = _child_cell_id(_slice_index(self._on_axis()))
        for level in self.levels:
            cell = F.col("cell") if level is self.levels[-1] else child
            assigned = level.attach(rows).withColumns(
                {"reach": sq_radius, "cell": cell}
            )
            rows = assigned.select(rows.columns)
        return rows

    def within_reach(self, queries: DataFrame, slack: float) -> DataFrame:
        """Pair each query with every ``cell`` whose bounding box is within its radius / ``slack``."""
        rows = _assign_root_cell(queries)
        sq_radius = F.col("reach") * (_ROUNDING_FACTOR / slack**2)
        min_sq_distance = self._squared(
            lambda x, low, high: F.greatest(low - x, x - high, F.lit(0.0))
        )
        coordinate = self._on_axis()
        radius = F.sqrt(sq_radius)
        slices = F.sequence(
            _slice_index(coordinate - radius), _slice_index(coordinate + radius)
        )
        for level in self.levels:
            in_range = level.attach(rows, "inner").filter(min_sq_distance <= sq_radius)
            if level is not self.levels[-1]:
                in_range = in_range.withColumn("slice", F.explode(slices))
                in_range = in_range.withColumn("cell", _child_cell_id(F.col("slice")))
            rows = in_range.select(rows.columns)
        return rows

    def _describe(self, cell_size: int) -> Lookup:
        """Compute each cell's size, bounding box, highest-variance axis and, if oversized, splits."""
        percentages = [index / _FAN_OUT for index in range(1, _FAN_OUT)]
        quantiles = partial(
            F.percentile_approx, percentage=percentages, accuracy=_QUANTILE_ACCURACY
        )
        # Split values only affect how balanced the child cells are, so a small sample is enough.
        sample_modulus = max(1, cell_size // _SPLIT_SAMPLE_SIZE)
        is_sampled = F.pmod(F.xxhash64("neighbour_id"), sample_modulus) == 0
        axis_stats = [
            F.struct(
                F.when(F.min(axis) < F.max(axis), F.stddev_pop(axis)).alias("spread"),
                F.lit(index).alias("axis"),
                quantiles(F.when(is_sampled, F.col(axis))).alias("quantiles"),
            )
            for index, axis in enumerate(self.axes)
        ]
        cells = self.points.groupBy("cell").agg(
            F.count("*").alias("n_points"),
            F.array(*map(F.min, self.axes)).alias("low"),
            F.array(*map(F.max, self.axes)).alias("high"),
            F.array_max(F.array(*axis_stats)).alias("widest"),
        )
        load_factor = F.col("n_points") / cell_size
        low = F.get("low", "widest.axis")
        high = F.get("high", "widest.axis")
        stride = F.when(load_factor > 3.5, 1).when(load_factor > 1.75, 2).otherwise(4)
        splits = F.filter(
            "widest.quantiles",
            lambda split, i: ((i + 1) % stride == 0) & (split < high),
        )
        # If nearly all points tie at the maximum, split just below it to separate them from the rest.
        just_below_high = F.greatest(low, high - F.abs(high) * 2.0**-52 - 5e-324)
        splits = F.when(F.size(splits) > 0, F.array_distinct(splits)).otherwise(
            F.array(just_below_high)
        )
        splits = F.when(load_factor > 1, splits).otherwise(F.array())
        cells = cells.select(
            "cell", "n_points", "low", "high", "widest.axis", splits.alias("cuts")
        )
        return Lookup.of(cells, ["cell"])

    def _on_axis(self) -> Column:
        return F.get(F.array(*self.axes), "axis")

    def _squared(self, axis_distance) -> Column:
        distances = [
            axis_distance(F.col(axis), F.get("low", index), F.get("high", index))
            for index, axis in enumerate(self.axes)
        ]
        return sum_columns(distance**2 for distance in distances)


def _assign_root_cell(df: DataFrame) -> DataFrame:
    """Assign rows to the root cell and materialize, as a join on a constant becomes a nested loop."""
    return materialize(df.withColumn("cell", F.lit("")))


def _slice_index(value: Column) -> Column:
    """Count the splits below ``value``, evaluating it once rather than once per split."""
    counts = F.transform(
        F.array(value), lambda x: F.size(F.filter("cuts", lambda split: split < x))
    )
    return F.get(counts, 0)


def _child_cell_id(slice_index: Column) -> Column:
    return F.concat("cell", slice_index.cast("string"))


def _find_nearest_points(
    queries: DataFrame, cells: _CellIndex, k: int, slack: float
) -> DataFrame:
    """Return each query with a ``found`` array of its ``k`` nearest points, sorted by distance."""
    own_cell_pairs = materialize(_search_cells(cells.locate(queries, k), cells, k))
    query_bounds = own_cell_pairs.filter("is_first").select(
        *cells.axes, F.col("cell").alias("home"), "reach"
    )
    probes = (
        cells.within_reach(query_bounds, slack)
        .filter(F.col("cell") != F.col("home"))
        .drop("home")
    )
    pairs = own_cell_pairs.unionByName(_search_cells(probes, cells, k))

    distance_window = Window.partitionBy(*cells.axes).orderBy(
        "distance", "neighbour_id"
    )
    top_k = pairs.withColumn("rank", F.row_number().over(distance_window)).filter(
        F.col("rank") <= k
    )
    neighbour = F.struct("distance", *cells.points.drop("cell", *cells.axes).columns)
    return top_k.groupBy(*cells.axes).agg(
        F.sort_array(F.collect_list(neighbour)).alias("found")
    )


def _search_cells(probes: DataFrame, cells: _CellIndex, k: int) -> DataFrame:
    """Pair each (query, cell) probe with the cell's ``k`` nearest points within the search radius.

    A cell with many probes is searched in several shards, so both sides of a cogroup are bounded.
    """
    probes, axes = materialize(probes), cells.axes
    n_shards = F.ceil(F.count("*") / QUERIES_PER_GROUP).alias("n_shards")
    shard_counts = Lookup.of(probes.groupBy("cell").agg(n_shards), ["cell"])
    query_shard = F.pmod(F.xxhash64(*axes), F.col("n_shards"))
    all_shards = F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))

    def group_by_shard(df: DataFrame, shard: Column):
        sharded = shard_counts.attach(df, "inner").select(
            *df.columns, shard.alias("shard")
        )
        sharded = sharded.repartition(
            get_compute_partition_count(df.sparkSession), "cell", "shard"
        )
        return sharded.toDF(*sharded.columns).groupBy("cell", "shard")

    def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.drop_columns(["cell", "shard"])
        return _find_nearest_in_cell(queries.drop_columns("shard"), candidates, axes, k)

    neighbour_schema = cells.points.drop("cell", *axes).schema
    schema = [
        *probes.schema,
        *neighbour_schema,
        *StructType.fromDDL("distance double, is_first boolean"),
    ]
    cogrouped = group_by_shard(probes, query_shard).cogroup(
        group_by_shard(cells.points, all_shards)
    )
    return cogrouped.applyInArrow(search_cell, StructType(schema))


def _find_nearest_in_cell(
    queries: pa.Table, candidates: pa.Table, axes: list[str], k: int
) -> pa.Table:
    """Return one cell's nearest pairs, including ties, capping ``reach`` at the k-th squared distance."""
    query_coords, candidate_coords = (
        np.column_stack([table[axis] for axis in axes])
        for table in (queries, candidates)
    )
    query_idx, candidate_idx = _find_candidate_pairs(
        query_coords, candidate_coords, min(k, len(candidate_coords))
    )
    sq_distances = sum(
        np.square(query_coords[query_idx] - candidate_coords[candidate_idx]).T
    )
    order = np.lexsort((sq_distances, query_idx))
    query_idx = query_idx[order]
    candidate_idx = candidate_idx[order]
    sq_distances = sq_distances[order]
    group_start = np.searchsorted(query_idx, query_idx)

    sq_radius = queries["reach"].to_numpy()[query_idx]
    if len(candidate_coords) >= k:
        sq_radius = np.minimum(sq_radius, sq_distances[group_start + k - 1])
    pairs = dict(zip(queries.column_names, queries.take(query_idx).columns))
    neighbours = candidates.drop_columns(axes).take(candidate_idx)
    pairs |= dict(zip(neighbours.column_names, neighbours.columns))
    pairs |= {
        "reach": sq_radius,
        "distance": np.sqrt(sq_distances),
        "is_first": group_start == np.arange(len(group_start)),
    }
    return pa.table(pairs).filter(sq_distances <= sq_radius * _ROUNDING_FACTOR)


def _find_candidate_pairs(
    queries: np.ndarray, other: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs that may be among the ``k`` nearest, using matrix products.

    This is fast but inexact, so every pair within rounding error of the k-th nearest is kept.
    """
    queries = queries - other[0]
    other = other - other[0]
    sq_norms = np.square(other).sum(axis=1)
    tolerances = (_ROUNDING_FACTOR - 1) * (
        np.square(queries).sum(axis=1) + sq_norms.max()
    )
    block_rows = max(1, _DISTANCES_PER_BLOCK // len(other))
    flat_indices = []
    for start in range(0, len(queries), block_rows):
        block = slice(start, start + block_rows)
        approx_scores = -2 * queries[block] @ other.T + sq_norms
        threshold = (
            np.partition(approx_scores, k - 1, axis=1)[:, k - 1] + tolerances[block]
        )
        flat_indices.append(
            start * len(other) + np.flatnonzero(~(approx_scores > threshold[:, None]))
        )
    return np.divmod(np.concatenate(flat_indices), len(other))
