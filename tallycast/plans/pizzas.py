"""Simple linear regression of pizza prices on diameter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.numeric import snap_to_zero
from tallycast.models.linear import fit_line
from tallycast.operators.columns import with_summary
from tallycast.sources.tables import read_table
from tallycast.workspace import create_small_df

NEW_DIAMETER = 20


def _read_priced_pizzas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pizzas").dropna(subset=["diameter", "price"])


def pizza_price_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one regression across shops; return mean and predicted prices per size, including 20 inches."""
    pizzas = _read_priced_pizzas(spark, data_dir).select("diameter", "price")
    new_size = create_small_df(
        spark, [(NEW_DIAMETER, None)], "diameter bigint, price bigint"
    )
    size_stats = (
        pizzas.union(new_size)
        .groupBy("diameter")
        .agg(F.count("price").alias("n_rows"), F.avg("price").alias("mean_price"))
    )
    predicted_price = (F.col("intercept") + F.col("slope") * F.col("diameter")).alias(
        "predicted_price"
    )
    with_coefficients = with_summary(
        size_stats, pizzas.agg(*fit_line("diameter", "price"))
    ).dropna(subset="slope")
    return with_coefficients.select(
        *size_stats.columns, predicted_price, "slope", "intercept"
    )


def pizza_shop_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression per shop and predict its price for a 20-inch pizza."""
    by_shop = _read_priced_pizzas(spark, data_dir).groupBy("shop_id")
    regressions = by_shop.agg(
        F.count("*").alias("n_rows"), *fit_line("diameter", "price")
    )
    regressions = regressions.withColumn(
        "price_at_20", F.col("intercept") + NEW_DIAMETER * F.col("slope")
    )
    fitted_cols = ("slope", "intercept", "price_at_20")
    return regressions.withColumns(
        {name: snap_to_zero(F.col(name)) for name in fitted_cols}
    )
