"""Row numbers, first and last rows, and rankings. Order always comes from explicit columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.workspace import materialize


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Index rows from 0 to n-1 by ``order_by``, without moving them to a single partition.

    Each range partition is sorted and numbered independently, then offset by the row counts of
    the preceding partitions. Only one summary row per partition is collected to the driver.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        partitioned.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        numbered.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )

    offsets = [0] * (1 + max((row[0] for row in partition_stats), default=0))
    n_preceding = 0
    for partition_id, first_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = n_preceding - first_id
        n_preceding += n_rows
    row_index = F.col("_serial") + F.get(F.lit(offsets), "_range")
    return numbered.withColumn(name, row_index).drop("_range", "_serial")


def with_sequence_id(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add sequential string ids '1' to 'n' as column ``name``, unless it already exists."""
    if name in df.columns:
        return df
    numbered = with_row_index(df, order_by, "_position")
    return numbered.withColumn(name, (F.col("_position") + 1).cast("string")).drop(
        "_position"
    )


def head(df: DataFrame, order_by: Sequence[Column | str], n: int = 5) -> DataFrame:
    return df.orderBy(*order_by).limit(n)


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1 in ``place``. Each task emits only its local top ``n``."""
    return head(df, order_by, n).withColumn(
        "place", F.row_number().over(Window.orderBy(*order_by))
    )


def tail(df: DataFrame, keys: Sequence[str], order_by: str, n: int) -> DataFrame:
    """Return the last ``n`` rows of each series, with ``rows_back`` counting from 0 at the latest."""
    latest_first = Window.partitionBy(*keys).orderBy(F.desc(order_by))
    return (
        df.withColumn("rows_back", F.row_number().over(latest_first))
        .filter(F.col("rows_back") <= n)
        .withColumn("rows_back", F.col("rows_back") - 1)
    )


def with_best_flag(scores: DataFrame, candidate_column: str, loss: Column) -> DataFrame:
    """Flag the rows of the candidate with the lowest loss, breaking ties by the smallest candidate."""
    best_candidate = scores.agg(
        F.min_by(candidate_column, F.struct(loss, candidate_column))
    ).scalar()
    return scores.withColumn("is_best", F.col(candidate_column) == best_candidate)
