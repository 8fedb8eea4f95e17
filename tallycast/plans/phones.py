"""Nearest-neighbour search and price tier classification of phones by weight and price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.scoring import map_values
from tallycast.operators.neighbours import classify_by_neighbours, nearest_neighbours
from tallycast.sources.tables import read_table

FEATURES = ("weight_g", "price")
TIERS = {0: "Cheap", 1: "Expensive"}


def _read_all_and_labelled_phones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    phones = read_table(spark, data_dir, "phones").dropna(subset=FEATURES)
    return phones, phones.filter(F.col("tier").isin(*TIERS))


def phone_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each phone's three nearest labelled neighbours by exact search, excluding itself."""
    phones, labelled = _read_all_and_labelled_phones(spark, data_dir)
    neighbours = nearest_neighbours(
        phones, labelled, "phone_id", FEATURES, label="tier", exclude_self=True
    )
    return neighbours.withColumnRenamed("neighbour_label", "neighbour_tier")


def phone_tier_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unlabelled phone as cheap or expensive by k-NN majority vote (k=3)."""
    phones, labelled = _read_all_and_labelled_phones(spark, data_dir)
    unlabelled = phones.filter(F.col("tier").isNull())
    tier = F.col("predicted").cast("int")
    return classify_by_neighbours(
        unlabelled, labelled, "phone_id", FEATURES, "tier"
    ).select(
        "phone_id",
        tier.alias("predicted_tier"),
        "votes",
        map_values(tier, TIERS).alias("category"),
    )
