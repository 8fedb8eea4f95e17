"""Binned training data for large tables, cached on the executors for repeated passes.

The thresholds match those MLlib chooses for the same rows, so both implementations train the same model.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.models.training import repartition_deterministically
from tallycast.operators.columns import quoted_col, unique_column_name
from tallycast.operators.splits import SEED
from tallycast.workspace import cached

# Above this row count, scanning packed bins is cheaper than scanning MLlib's per-row objects.
LARGE_TABLE_ROWS = 100_000
MIN_SAMPLED_ROWS = 10_000

# Target size of a full partition, and the number of consecutive rows assigned to a partition as one run.
_FULL_PART_BYTES = 2**25
_RUN_ROWS = 5_000

# Maximum number of output partitions for the unordered rows of one input partition.
_MAX_RUNS = 16

# Every pass reads all partitions, so they are stored uncompressed, in slices small enough to process in cache.
PARTITION_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_SLICE_ROWS = 65_536

_PACKED_SCHEMA = "run bigint, place bigint, bins binary, labels binary"


class BitField(NamedTuple):
    """A feature's location in the packed bin matrix: row ``line``, bit offset ``shift`` and width ``bits``."""

    line: int
    shift: int
    bits: int


@dataclass(frozen=True)
class BinnedRows:
    """Binned training data. Each record of ``parts`` holds the packed bin matrix and labels for a slice of rows.

    ``fields`` locates each feature in the matrix. A value's bin is the number of its feature's ``thresholds`` below it.
    """

    thresholds: Sequence[np.ndarray]
    fields: Sequence[BitField]
    parts: RDD

    @property
    def sizes(self) -> list[int]:
        """The number of bins per feature."""
        return [len(splits) + 1 for splits in self.thresholds]


@contextmanager
def binned_rows(
    df: DataFrame,
    key: Sequence[str],
    features: Column,
    label: Column,
    n_bins: int,
    n_rows: int,
    part_rows: int,
    only_counted: bool = False,
) -> Iterator[BinnedRows]:
    """Bin all ``n_rows`` rows of ``df`` and persist them for the duration of the context.

    Floating-point label sums depend on addition order, so the layout is determined only by the data and each feature
    gets its own matrix row. Set ``only_counted`` when only counts are needed: rows are then binned before any
    shuffle, and features with few bins are packed into the same matrix row.

    Partition size grows from ``part_rows`` with the square root of the row count, up to ``_FULL_PART_BYTES``.
    """
    features = features.cast("array<double>").alias("features")
    n_bins = min(n_bins, n_rows)
    fraction = min(max(n_bins**2, MIN_SAMPLED_ROWS) / max(n_rows, 1), 1.0)
    with (
        nullcontext(df)
        if only_counted
        else cached(repartition_deterministically(df, key, n_rows))
    ) as source_df:
        sample_df = (
            _sample_by_key(df, key, n_rows, fraction)
            if only_counted
            else _sample(source_df, fraction)
        )
        thresholds = _compute_thresholds(sample_df, features, n_bins, fraction * n_rows)
        fields = _build_bit_fields(thresholds, only_counted)
        n_lines = fields[-1].line + 1
        row_id = F.monotonically_increasing_id()
        n_partitions = math.ceil(
            max(
                math.sqrt(n_rows / part_rows), n_rows * (n_lines + 8) / _FULL_PART_BYTES
            )
        )
        run = (
            F.pmod(F.hash(*map(quoted_col, key)), min(n_partitions, _MAX_RUNS))
            if only_counted
            else F.floor(row_id / _RUN_ROWS)
        )
        run = (run.cast("bigint") + F.hash(F.spark_partition_id())).alias("run")
        training_df = source_df.select(
            run, row_id.alias("place"), features, label.cast("double").alias("label")
        )
        packed_df = training_df.mapInArrow(
            partial(_pack_bins, thresholds, fields), _PACKED_SCHEMA
        )
        binned_rdd = (
            packed_df.rdd.keyBy(lambda batch: batch.run)
            .partitionBy(n_partitions)
            .values()
        )
        binned_rdd = binned_rdd.mapPartitions(
            partial(_unpack_bins, n_lines, get_bin_dtype(thresholds))
        )
        binned_rdd.persist(PARTITION_STORAGE_LEVEL).count()
    try:
        yield BinnedRows(thresholds, fields, binned_rdd)
    finally:
        binned_rdd.unpersist()


def to_feature_matrix(arrays: pa.Array) -> np.ndarray:
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def get_bin_dtype(thresholds: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, thresholds)))


def bin_features(
    feature_matrix: np.ndarray, thresholds: Sequence[np.ndarray]
) -> np.ndarray:
    bins = np.empty(feature_matrix.shape, get_bin_dtype(thresholds))
    for feature, (splits, values) in enumerate(
        zip(thresholds, feature_matrix.T, strict=True)
    ):
        bins[:, feature] = np.searchsorted(splits, values)
    return bins


def bin_training_features(
    arrays: pa.Array, labels: pa.Array, thresholds: Sequence[np.ndarray]
) -> np.ndarray:
    feature_matrix = to_feature_matrix(arrays)
    if not (
        np.isfinite(feature_matrix).all()
        and np.isfinite(labels.to_numpy(zero_copy_only=False)).all()
    ):
        raise ValueError("The features and labels of training rows must be finite.")
    return bin_features(feature_matrix, thresholds)


def _build_bit_fields(
    thresholds: Sequence[np.ndarray], pack_features: bool
) -> list[BitField]:
    """Assign each feature a bit field. With ``pack_features``, adjacent features share a byte where they fit."""
    fields, line, shift = [], 0, 0
    for bits in (max(len(splits), 1).bit_length() for splits in thresholds):
        if fields and not (pack_features and shift + bits <= 8):
            line, shift = line + 1, 0
        fields.append(BitField(line, shift, bits))
        shift += bits
    return fields


def _compute_thresholds(
    sample_df: DataFrame, features: Column, n_bins: int, n_expected: float
) -> list[np.ndarray]:
    values_df = sample_df.select(F.posexplode(features).alias("feature", "value"))
    counts = (
        values_df.groupBy("feature", "value")
        .count()
        .toArrow()
        .to_pandas()
        .set_index("value")
    )
    return [
        _find_quantile_splits(group["count"].to_dict(), n_expected, n_bins)
        for _, group in counts.groupby("feature")
    ]


def _sample(partitioned_df: DataFrame, fraction: float) -> DataFrame:
    """Sample the same rows as ``_sample_with_jvm_rdd``, converting only row ids to an RDD."""
    id_col = unique_column_name(partitioned_df, "place")
    indexed_df = partitioned_df.withColumn(id_col, F.monotonically_increasing_id())
    return indexed_df.join(
        F.broadcast(_sample_with_jvm_rdd(indexed_df.select(id_col), fraction)),
        id_col,
        "semi",
    )


def _sample_by_key(
    df: DataFrame, key: Sequence[str], n_rows: int, fraction: float
) -> DataFrame:
    """Sample like ``_sample``, but repartition only the keys. A duplicate key yields one of its rows per draw."""
    key_col, count_col, rank_col = (
        unique_column_name(df, name) for name in ("identity", "n_draws", "turn")
    )
    columns = [quoted_col(name) for name in key]
    sampled_keys = _sample_with_jvm_rdd(
        repartition_deterministically(df.select(*columns), key, n_rows), fraction
    )
    key_counts = sampled_keys.groupBy(F.struct(*columns).alias(key_col)).agg(
        F.count("*").alias(count_col)
    )
    matched_df = df.withColumn(key_col, F.struct(*columns)).join(
        F.broadcast(key_counts), key_col
    )
    matched_df = matched_df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(F.rand(SEED)))
    )
    return matched_df.where(F.col(rank_col) <= F.col(count_col))


def _sample_with_jvm_rdd(partitioned_df: DataFrame, fraction: float) -> DataFrame:
    """Sample the same rows as MLlib. Only the JVM's ``RDD.sample`` reproduces its random draws."""
    spark = partitioned_df.sparkSession
    jdf = partitioned_df._jdf
    sampled_rdd = jdf.javaRDD().sample(
        False,
        fraction,
        spark._jvm.org.apache.spark.util.random.XORShiftRandom(SEED).nextInt(),
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, jdf.schema()), spark
    )


def _find_quantile_splits(
    counts: dict[float, float], n_expected: float, n_bins: int
) -> np.ndarray:
    """Choose splits at midpoints between sampled values. As in MLlib, zeros pad the sample to its expected size."""
    counts = {value: count for value, count in counts.items() if value != 0}
    n_nonzero = sum(counts.values())
    if n_expected > n_nonzero and not math.isclose(n_expected, n_nonzero):
        counts[0.0] = n_expected - n_nonzero
    values = np.array(sorted(counts))
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints
    cumulative_counts = np.cumsum([counts[value] for value in sorted(counts)]).tolist()
    stride = n_expected / n_bins
    splits, target = [], stride
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target) < abs(next_count - target):
            splits.append(midpoint)
            target += stride
    return np.array(splits)


def _pack_bins(
    thresholds: Sequence[np.ndarray],
    fields: Sequence[BitField],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bins = bin_training_features(batch["features"], batch["label"], thresholds)
        packed = np.zeros((fields[-1].line + 1, len(bins)), bins.dtype)
        for field, feature_bins in zip(fields, bins.T, strict=True):
            packed[field.line] |= feature_bins << field.shift
        labels, runs = batch["label"].to_numpy(), batch["run"].to_numpy()
        for rows in (np.flatnonzero(runs == run) for run in np.unique(runs)):
            payload = {
                "bins": [packed.take(rows, axis=1).tobytes()],
                "labels": [labels.take(rows).tobytes()],
            }
            yield pa.record_batch(
                {name: batch[name].slice(rows[0], 1) for name in ("run", "place")}
                | payload
            )


def _unpack_bins(
    n_lines: int, dtype: np.dtype, batches: Iterable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if batches := sorted(batches, key=lambda batch: batch.place):
        bins = np.hstack(
            [np.frombuffer(batch.bins, dtype).reshape(n_lines, -1) for batch in batches]
        )
        labels = np.concatenate([np.frombuffer(batch.labels) for batch in batches])
        for rows in (
            slice(start, start + _SLICE_ROWS)
            for start in range(0, len(labels), _SLICE_ROWS)
        ):
            yield bins[:, rows].copy(), labels[rows]
