"""Linear regression of house prices on size and number of bedrooms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.models.linear import LinearModel, cross_predict_linear, fit_linear
from tallycast.operators import metrics
from tallycast.operators.columns import with_summary
from tallycast.operators.splits import with_folds
from tallycast.sources.folders import Folder
from tallycast.sources.tables import read_table
from tallycast.workspace import materialize

FEATURES = ("size_sqft", "bedrooms")
NEW_HOUSE = {"size_sqft": 1600, "bedrooms": 3}


def _read_priced_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "houses").dropna(subset=[*FEATURES, "price"])


def _null_if_underdetermined(model: LinearModel, value: Column | float) -> Column:
    """Return ``value``, or null if the model's coefficients have no unique solution."""
    return F.when(F.lit(model.is_unique), value)


def house_price_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least squares on all priced houses; return coefficients, metrics and a new house's price."""
    houses = _read_priced_houses(spark, data_dir)
    model = fit_linear(houses, FEATURES, "price")
    weighted_sum = sum(
        model.coefficients[name] * value for name, value in NEW_HOUSE.items()
    )
    results = {
        "intercept": model.intercept,
        "coef_size": model.coefficients["size_sqft"],
        "coef_bedrooms": model.coefficients["bedrooms"],
        "mse": metrics.mse("price"),
        "r2": metrics.r2("price"),
        "new_house_price": model.intercept + weighted_sum,
    }
    return houses.withColumn("predicted", model.score).agg(
        F.count("*").alias("n_rows"),
        *(
            _null_if_underdetermined(model, value).alias(name)
            for name, value in results.items()
        ),
    )


def house_price_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the model, save it as ``model``, reload it and predict prices for unpriced houses."""
    model_folder = Folder.at(spark, output_dir) / "model"
    fit_linear(_read_priced_houses(spark, data_dir), FEATURES, "price").save(
        model_folder
    )
    model = LinearModel.load(model_folder)
    unpriced = read_table(spark, data_dir, "houses").filter(F.col("price").isNull())
    return unpriced.select(
        "house_id",
        _null_if_underdetermined(model, model.score).alias("predicted_price"),
    )


def house_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate over five contiguous folds and return the per-fold and mean MAE."""
    houses = with_folds(_read_priced_houses(spark, data_dir), ["house_id"])
    by_fold = cross_predict_linear(houses, FEATURES, "price").groupBy("fold")
    fold_metrics = materialize(
        by_fold.agg(F.count("*").alias("n_rows"), metrics.mae("price").alias("mae"))
    )
    return with_summary(fold_metrics, fold_metrics.agg(F.avg("mae").alias("cv_mae")))
