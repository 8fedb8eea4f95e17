"""Tests for the operators that distribute global row numbering, joins and quantiles across tasks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallycast.operators import ordering
from tallycast.operators.lookup import BROADCAST_SETTING, Lookup
from tallycast.operators.quantiles import exact_quantiles
from tallycast.workspace import create_small_df
from tests.support import to_sorted_pandas, get_executed_plan, collect_sorted_rows


@pytest.fixture
def many_partitions(setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "12")


def test_row_index_is_contiguous_across_partitions(spark, many_partitions):
    unsorted_df = spark.range(1000).select((F.col("id") * 37 % 1000).alias("value"))
    result = to_sorted_pandas(
        ordering.with_row_index(unsorted_df, ["value"], "position")
    )
    assert result.position.tolist() == list(range(1000))


def test_row_index_handles_empty_input(spark):
    assert ordering.with_row_index(spark.range(0), ["id"], "position").collect() == []


def test_head_tail_top_n_and_best_flag(spark):
    df = create_small_df(
        spark,
        [("a", 1, 5.0), ("a", 2, 3.0), ("b", 3, 3.0)],
        "k string, t int, v double",
    )
    assert collect_sorted_rows(ordering.head(df, ["t"], 1)) == [("a", 1, 5.0)]
    assert collect_sorted_rows(ordering.tail(df, ["k"], "t", 1)) == [
        ("a", 2, 3.0, 0),
        ("b", 3, 3.0, 0),
    ]
    assert collect_sorted_rows(
        ordering.top_n(df, ["v", "t"], 2).select("t", "place")
    ) == [(2, 1), (3, 2)]
    assert collect_sorted_rows(
        ordering.with_best_flag(df, "t", F.col("v")).where("is_best").select("t")
    ) == [(2,)]


def test_quantiles_are_exact_across_partitions_and_ties(spark, many_partitions):
    rng = np.random.default_rng(0)
    groups = {
        "tied": np.r_[rng.normal(size=600), np.zeros(300)],
        "single": np.array([4.0]),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    probabilities = {
        "least": 0.0,
        "low": 0.013,
        "middle": 0.5,
        "high": 0.99,
        "most": 1.0,
    }
    quantiles_df = exact_quantiles(
        create_small_df(spark, rows, "name string, x double"),
        "x",
        probabilities,
        ["name"],
    )
    for (name, *quantiles), expected_name in zip(
        collect_sorted_rows(quantiles_df), sorted(groups), strict=True
    ):
        assert name == expected_name
        assert quantiles == pytest.approx(
            np.quantile(groups[name], list(probabilities.values()))
        )


def test_lookup_above_broadcast_threshold_distributes_skewed_key(
    spark, setting, many_partitions
):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1100)
    skewed_df = spark.range(90_000).withColumn("key", skewed_key)
    lookup = Lookup(
        spark.range(1000).select(F.col("id").alias("key"), -F.col("id")), ["key"]
    )
    assert "BroadcastHashJoin" in get_executed_plan(lookup.attach(skewed_df))

    setting(BROADCAST_SETTING, str(lookup.n_bytes - 1))
    joined_df = (
        lookup.attach(skewed_df)
        .toDF("key", "id", "value")
        .withColumn("task", F.spark_partition_id())
    )
    result = to_sorted_pandas(joined_df, "id")
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert result.id.tolist() == list(range(90_000))
    assert result.value.equals(-result.key.where(result.key < 1000))
    assert result.task.value_counts().max() < 1.5 * 90_000 / 12


def test_shuffle_lookup_supports_unhashable_column_types(spark, setting):
    setting(BROADCAST_SETTING, "0")
    tags = F.create_map(F.lit("id"), "id")
    unhashable_cols = {
        "tags": tags,
        "nested": F.array(F.struct(tags)),
        "raw": F.parse_json(F.lit("{}")),
    }
    joined_df = Lookup(spark.range(2), ["id"]).attach(
        spark.range(3).withColumns(unhashable_cols), "inner"
    )
    assert {row.id: row.tags for row in joined_df.collect()} == {
        0: {"id": 0},
        1: {"id": 1},
    }


def test_lookup_size_includes_nested_strings(spark):
    nested_col = F.array(F.struct(F.repeat(F.lit("é"), 500).alias("text")))
    assert (
        Lookup(spark.range(10).withColumn("nested", nested_col), ["id"]).n_bytes
        > 10 * 1000
    )
