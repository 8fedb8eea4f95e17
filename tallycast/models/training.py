"""Helpers for preparing MLlib training data and reading fitted models."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.operators.columns import quoted_col
from tallycast.workspace import new_scratch_path, get_checkpoint_folder

# Split thresholds are chosen from this many quantiles of each feature.
THRESHOLD_BINS = 256

SMALL_PARTITION_ROWS = 8_000
FULL_PARTITION_ROWS = 500_000


def feature_array(columns: Sequence[str]) -> Column:
    return F.array(*(quoted_col(name).cast("double") for name in columns))


def repartition_deterministically(
    df: DataFrame,
    key: Sequence[str],
    n_rows: int,
    partition_rows: int = SMALL_PARTITION_ROWS,
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Repartition the ``n_rows`` rows of ``df`` by the unique ``key`` and sort each partition for a reproducible fit.

    MLlib seeds its sampling per partition, so partitioning must depend only on the data, not on input files
    or cluster size. Each partition adds partial statistics to every pass, so the partition size grows
    from ``partition_rows`` with the square root of the row count, up to ``FULL_PARTITION_ROWS``.
    """
    get_checkpoint_folder(df.sparkSession)
    if n_rows == 0:
        raise ValueError("There are no training rows.")
    n_partitions = max(
        2, math.sqrt(n_rows / partition_rows), n_rows / FULL_PARTITION_ROWS
    )
    return df.repartition(
        math.ceil(n_partitions), *map(quoted_col, key)
    ).sortWithinPartitions(*order_by, *map(quoted_col, key))


def prepare_training_data(
    df: DataFrame,
    key: Sequence[str],
    features: Column,
    partition_rows: int = SMALL_PARTITION_ROWS,
    order_by: Sequence[Column] = (),
    n_rows: int | None = None,
    **extra_columns: Column,
) -> DataFrame:
    """Repartition deterministically; select a ``features`` vector and ``extra_columns``. Counts rows if ``n_rows`` is None."""
    return repartition_deterministically(
        df, key, df.count() if n_rows is None else n_rows, partition_rows, order_by
    ).select(
        array_to_vector(features).alias("features"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def read_model_nodes(spark: SparkSession, model: MLWritable, schema: str) -> DataFrame:
    """Read an MLlib tree model's node table with ``schema``. Python can only access it through a saved copy."""
    path = new_scratch_path(spark, "trees")
    model.write().save(path)
    return spark.read.schema(schema).parquet(f"{path}/data")
