"""Profiling patient check-up records and modelling disease progression."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.functions.numeric import all_finite
from tallycast.operators import profiling
from tallycast.operators.encoding import StandardScaler
from tallycast.operators.neighbours import nearest_neighbours
from tallycast.plans.regression import RegressionTable, run_boosted_regression
from tallycast.sources.tables import read_table

ID, TARGET = "record_id", "progression"
FEATURES = ("age", "sex", "bmi", "bp", "s1", "s2", "s3", "s4", "s5", "s6")

# Prune a cell unless it could contain a neighbour this many times closer than the current candidates.
NEIGHBOUR_SLACK = 2.25

# In ten dimensions a record has many adjacent cells, so fewer, larger cells perform better.
NEIGHBOUR_CELL_SIZE = 4096


def _read_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patients").select(ID, *FEATURES, TARGET)


def _load_regression_table(spark: SparkSession, data_dir: str) -> RegressionTable:
    return RegressionTable.of(_read_patients(spark, data_dir), ID, TARGET)


def patient_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each measurement."""
    return profiling.describe(_read_patients(spark, data_dir).drop(ID))


def patient_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate records, ignoring the ID. Duplicates can leak across a train/test split."""
    return profiling.count_duplicates(_read_patients(spark, data_dir).drop(ID))


def patient_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the ten features to mean 0 and standard deviation 1."""
    features = _read_patients(spark, data_dir).drop(TARGET)
    return StandardScaler.fit(features, FEATURES).transform(features)


def patient_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three approximate nearest neighbours per patient; results are nearly always exact."""
    records = _read_patients(spark, data_dir).filter(all_finite(FEATURES))
    search_options = {"slack": NEIGHBOUR_SLACK, "cell_size": NEIGHBOUR_CELL_SIZE}
    return nearest_neighbours(
        records, records, ID, FEATURES, exclude_self=True, **search_options
    )


def progression_boosting_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the records, then fit, explain and evaluate a boosted model of progression."""
    return run_boosted_regression(
        _read_patients(spark, data_dir), TARGET, ID, output_dir
    )


def progression_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions from a boosted model with a lower learning rate."""
    return (
        _load_regression_table(spark, data_dir)
        .cross_validate()
        .withColumnRenamed("id", ID)
    )


def progression_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the total error reduction (gain) of their splits."""
    return _load_regression_table(spark, data_dir).fit().feature_importance()


def progression_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the drop in test R squared when each is permuted."""
    return _load_regression_table(spark, data_dir).fit().permutation_importance()


def progression_staged_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and test loss after each boosting iteration."""
    return _load_regression_table(spark, data_dir).fit().staged_loss()
