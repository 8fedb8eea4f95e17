"""Distributed connected components using iterative joins (based on Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.operators.lookup import Lookup
from tallycast.workspace import materialize


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``, given edges between ``node`` and ``other``.

    Roots have no output row. In each iteration, a node picks its minimum lower-numbered neighbor as its
    parent. The edge to the parent is redirected to the grandparent, and every other edge to the parents of
    its endpoints, so path lengths halve until every component is a star graph.
    """
    endpoints = F.greatest("node", "other").alias("high"), F.least(
        "node", "other"
    ).alias("low")
    edges_df = pairs_df.filter(F.col("node") != F.col("other")).select(*endpoints)
    while True:
        parents_df = materialize(
            edges_df.groupBy(F.col("high").alias("child")).agg(
                F.min("low").alias("parent")
            )
        )
        for endpoint in ("high", "low"):
            edges_df = Lookup(
                parents_df.toDF(endpoint, f"above_{endpoint}"), [endpoint]
            ).attach(edges_df)

        node = F.when(F.col("above_high") == F.col("low"), F.col("high")).otherwise(
            F.col("above_high")
        )
        updated_df = edges_df.withColumns(
            {"node": node, "other": F.coalesce("above_low", "low")}
        )
        has_changed = (F.col("node") != F.col("high")) | (
            F.col("other") != F.col("low")
        )
        updated_df = updated_df.filter(F.col("node") != F.col("other")).select(
            *endpoints, has_changed.alias("moved")
        )
        edges_df = materialize(
            updated_df.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        if not edges_df.filter("moved").count():
            return edges_df.select(
                F.col("high").alias("node"), F.col("low").alias("root")
            )
        edges_df = edges_df.drop("moved")
