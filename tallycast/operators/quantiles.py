"""Exact quantiles of groups too large for one task.

Spark's ``percentile`` collects all distinct values of a group in one buffer. This module instead
range-partitions the distinct values, uses per-partition counts to locate the required ranks, and
sorts only the partitions that contain them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.workspace import materialize


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with a column for each named quantile, ignoring nulls.

    The quantile for probability q is at zero-based position q * (n - 1) of the sorted values,
    with linear interpolation between adjacent values.
    """
    value_counts_df = (
        df.dropna(subset=column).groupBy(*keys, F.col(column).alias("value")).count()
    )
    value_counts_df = materialize(
        value_counts_df.repartitionByRange(*keys, "value").withColumn(
            "range", F.spark_partition_id()
        )
    )
    positions = {
        name: (F.col("n_values") - 1) * probability
        for name, probability in probabilities.items()
    }

    group_window = Window.partitionBy(*keys)
    ranges_df = value_counts_df.groupBy(*keys, "range").agg(
        F.sum("count").alias("count")
    )
    ranges_df = ranges_df.withColumns(
        {
            "first": _preceding_count(group_window.orderBy("range")),
            "n_values": F.sum("count").over(group_window),
        }
    )
    target_ranges_df = ranges_df.filter(
        F.exists(
            F.array(*positions.values()),
            lambda pos: _contains_rank(F.floor(pos)) | _contains_rank(F.ceil(pos)),
        )
    )

    range_window = Window.partitionBy(*keys, "range").orderBy("value")
    ranked_df = value_counts_df.join(
        target_ranges_df.drop("count"), [*keys, "range"]
    ).withColumn("first", F.col("first") + _preceding_count(range_window))
    return ranked_df.groupBy(*keys).agg(
        *(_interpolate_at(pos).alias(name) for name, pos in positions.items())
    )


def _preceding_count(window) -> Column:
    return F.sum("count").over(window) - F.col("count")


def _contains_rank(rank: Column) -> Column:
    return (F.col("first") <= rank) & (rank < F.col("first") + F.col("count"))


def _interpolate_at(position: Column) -> Column:
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col("value")))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))
