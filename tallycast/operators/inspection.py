"""Model inspection: permutation importance and response curves."""

import math
import random
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.numeric import is_finite
from tallycast.operators import metrics
from tallycast.operators.ordering import with_row_index
from tallycast.operators.splits import SEED, digest
from tallycast.workspace import spread, get_compute_partition_count


def linspace_grid(df: DataFrame, column: str, n_points: int = 300) -> DataFrame:
    """Return evenly spaced values between a column's finite minimum and maximum, inclusive."""
    bounds = df.filter(is_finite(column)).agg(
        F.min(column).alias("low"), F.max(column).alias("high")
    )
    last_index = n_points - 1
    points = bounds.dropna().withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(last_index)))
    )
    value = F.col("low") + (F.col("high") - F.col("low")) * (
        F.col("point_no") / last_index
    )
    value = F.when(F.col("point_no") == last_index, F.col("high")).otherwise(value)
    return points.select("point_no", value.alias(column))


def permutation_importance(
    df: DataFrame,
    feature_names: Sequence[str],
    predict: Callable[[DataFrame], DataFrame],
    n_repeats: int = 30,
    seed: int = SEED,
    swap_effects: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Compute the drop in R squared when a feature is permuted across all rows, per feature and repeat.

    ``df`` must have a unique ``id``, an ``inputs`` array and ``actual``; ``predict`` adds ``predicted``.
    Rows are indexed once in random order. Each repeat applies its own random affine permutation, in which
    row i is the donor of feature values for row (a * i + b) mod n. Donor inputs are shuffled once per
    repeat, and the per-feature variants are built after the join.

    Pass ``swap_effects`` to avoid scoring those variants. Given a row's inputs and its donor's, it returns
    an array of prediction deltas, one for each feature replaced by the donor's value.
    """
    scored = predict(df).select(
        "id", "inputs", "actual", F.col("predicted").alias("base")
    )
    scored = with_row_index(scored, [digest("id", seed)], "position")
    n_rows, base_r2 = scored.agg(F.count("*"), metrics.r2(predicted="base")).first()
    if n_rows == 0:
        raise ValueError("There are no rows to shuffle.")

    n_features = len(feature_names)
    strides, offsets = _affine_permutations(n_rows, n_repeats, seed)
    target_index = F.col("position") * F.get(F.lit(strides), "repeat") + F.get(
        F.lit(offsets), "repeat"
    )
    donors = spread(scored).withColumn(
        "repeat", F.explode(F.sequence(F.lit(0), F.lit(n_repeats - 1)))
    )
    donors = donors.select(
        "repeat",
        (target_index % n_rows).alias("position"),
        F.col("inputs").alias("donor"),
    )

    pairs = donors.repartition(
        get_compute_partition_count(df.sparkSession), "position"
    ).join(scored.hint("merge"), "position")
    feature_no = F.col("feature_no")
    unpermuted_r2 = metrics.r2(predicted="base")
    if swap_effects:
        pairs = pairs.withColumn(
            "effects", swap_effects(F.col("inputs"), F.col("donor"))
        )
        variants = {
            f"variant_{index}": F.col("base") + F.col("effects")[index]
            for index in range(n_features)
        }
        feature_drops = F.array(
            *(unpermuted_r2 - metrics.r2(predicted=name) for name in variants)
        )
        r2_drops = (
            pairs.withColumns(variants)
            .groupBy("repeat")
            .agg(feature_drops.alias("drops"))
        )
        r2_drops = r2_drops.select(
            "repeat", F.posexplode("drops").alias("feature_no", "r2_drop")
        )
    else:
        permuted = pairs.select("*", F.posexplode("donor").alias("feature_no", "moved"))
        prefix = F.slice("inputs", 1, feature_no)
        suffix = F.slice("inputs", feature_no + 2, n_features)
        permuted = permuted.withColumn(
            "inputs", F.concat(prefix, F.array("moved"), suffix)
        )
        r2_drops = (
            predict(permuted)
            .groupBy("feature_no", "repeat")
            .agg((unpermuted_r2 - metrics.r2()).alias("r2_drop"))
        )
    r2_drops = r2_drops.select(
        F.get(F.lit(list(feature_names)), feature_no).alias("feature"),
        (F.col("repeat") + 1).alias("repeat_no"),
        F.lit(base_r2).alias("base_r2"),
        "r2_drop",
    )
    importances = r2_drops.withColumn(
        "importance", F.avg("r2_drop").over(Window.partitionBy("feature"))
    )
    rank_window = Window.orderBy(F.desc("importance"), "feature")
    return importances.withColumn("place", F.dense_rank().over(rank_window))


def _affine_permutations(
    n_rows: int, count: int, seed: int
) -> tuple[list[int], list[int]]:
    """Draw strides and offsets. Strides are coprime to ``n_rows`` and capped to avoid 64-bit overflow."""
    rng = random.Random(seed)
    strides = []
    while len(strides) < count:
        stride = rng.randint(1, min(n_rows, 2**62 // n_rows))
        if math.gcd(stride, n_rows) == 1:
            strides.append(stride)
    return strides, [rng.randrange(n_rows) for _ in strides]
