"""Flower species classification from four measurements, using a decision tree or k-nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.numeric import all_finite
from tallycast.models.training import feature_array
from tallycast.models.trees import Tree
from tallycast.operators import metrics, splits
from tallycast.operators.columns import with_summary
from tallycast.operators.neighbours import classify_by_neighbours
from tallycast.plans.classification import run_tree_classification
from tallycast.sources.tables import read_table
from tallycast.workspace import materialize

ID = "flower_id"
FEATURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def _read_valid_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    flowers_df = read_table(spark, data_dir, "flowers").dropna(subset="species")
    return flowers_df.filter(all_finite(FEATURES)).withColumnRenamed(
        "species", "actual"
    )


def _load_train_and_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return splits.get_train_and_test(
        splits.train_test_split(_read_valid_flowers(spark, data_dir), ID)
    )


def _fit_tree(train: DataFrame) -> Tree:
    return Tree.fit(train, ID, feature_array(FEATURES), "actual")


def _fit_and_predict(train: DataFrame, test: DataFrame) -> DataFrame:
    return test.withColumn(
        "predicted", _fit_tree(train).predict(feature_array(FEATURES))
    ).drop(*FEATURES)


def flower_tree_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an untuned tree's species predictions and accuracy on the test set."""
    predictions_df = materialize(
        _fit_and_predict(*_load_train_and_test(spark, data_dir)).drop("is_test")
    )
    return with_summary(
        predictions_df, predictions_df.agg(metrics.accuracy().alias("accuracy"))
    )


def flower_tuned_tree_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune, evaluate, save and describe a decision tree that predicts species."""
    flowers_df = _read_valid_flowers(spark, data_dir).withColumnRenamed(
        "actual", "species"
    )
    return run_tree_classification(flowers_df, "species", ID, output_dir)


def flower_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per node of the untuned tree, with its split rule, size, impurity and species."""
    train, _ = _load_train_and_test(spark, data_dir)
    return _fit_tree(train).describe(spark, FEATURES)


def flower_tree_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold tree predictions from stratified 5-fold cross-validation."""
    folds_df = splits.with_folds(
        _read_valid_flowers(spark, data_dir), [ID], stratify_by="actual"
    )
    predictions_df = splits.cross_val_predict(folds_df, _fit_and_predict)
    return metrics.with_fold_scores(predictions_df, metrics.accuracy()).select(
        ID,
        "fold",
        "actual",
        "predicted",
        F.col("fold_score").alias("fold_accuracy"),
        "cv_mean",
        "cv_std",
    )


def flower_knn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-species precision, recall and F1 for a k-NN classifier (k=3) on the test set."""
    train, test = _load_train_and_test(spark, data_dir)
    predictions_df = classify_by_neighbours(test, train, ID, FEATURES, "actual")
    return metrics.classification_report(
        metrics.confusion_matrix(predictions_df.join(test, ID))
    )
