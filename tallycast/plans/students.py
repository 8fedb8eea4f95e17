"""Logistic regression of exam pass probability on study hours."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.numeric import is_finite
from tallycast.functions.scoring import map_values, threshold_label
from tallycast.models.logistic import LogisticModel, fit_logistic
from tallycast.operators import metrics
from tallycast.operators.inspection import linspace_grid
from tallycast.operators.splits import Holdout
from tallycast.sources.delimited import read_csv_columns
from tallycast.sources.folders import Folder
from tallycast.sources.tables import read_table
from tallycast.workspace import materialize, create_small_df

log = logging.getLogger(__name__)

ID = "student_id"
HOURS = "study_hours"
PASSED = "passed"

# Fixed heuristic for scoring without a fitted model: log-odds = -1.5 + 0.6 * study hours.
FORMULA_MODEL = LogisticModel(-1.5, {HOURS: 0.6})
OUTCOMES = {0: "Fail", 1: "Pass"}
CURVE_POINTS = 300

_CURVE_SCHEMA = "point_no int, study_hours double, probability double"
_REPORT_SCHEMA = (
    "n_train bigint, n_test bigint, intercept double, slope double, accuracy double"
)


def filter_graded_students(students: DataFrame) -> DataFrame:
    return students.filter(is_finite(HOURS) & F.col(PASSED).isin(*OUTCOMES))


def fit_pass_model(students: DataFrame) -> tuple[LogisticModel | None, DataFrame]:
    """Fit on 80% of the graded rows; the model is None if the training set lacks either class.

    Also returns ``n_train`` and ``n_test`` for each (hours, outcome) pair. The model is fitted on
    these aggregates with ``n_train`` as the sample weight; duplicate student records each count.
    """
    holdout = Holdout.of(filter_graded_students(students), ID)
    record_counts_df = (
        filter_graded_students(students).groupBy(ID, HOURS, PASSED).count()
    )
    n_test = F.sum(holdout.test_copies(F.col("count")))
    split_counts = record_counts_df.groupBy(HOURS, PASSED)
    split_counts = split_counts.agg(
        (F.sum("count") - n_test).alias("n_train"), n_test.alias("n_test")
    )
    split_counts = materialize(split_counts)

    train_df = split_counts.filter(F.col("n_train") > 0)
    if train_df.select(PASSED).distinct().count() < len(OUTCOMES):
        log.warning(
            "No pass model was fitted: the training rows lack one of the two outcomes."
        )
        return None, split_counts
    return fit_logistic(train_df, [HOURS], PASSED, weight="n_train"), split_counts


def compute_pass_curve(students: DataFrame, model: LogisticModel | None) -> DataFrame:
    if model is None:
        return create_small_df(students.sparkSession, [], _CURVE_SCHEMA)
    return linspace_grid(students, HOURS, CURVE_POINTS).withColumn(
        "probability", model.probability
    )


def run_pass_model(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    label: str = PASSED,
) -> DataFrame:
    """Fit the pass model on a student CSV and return its coefficients and test accuracy.

    ``label`` names the binary target column (1 = passed). Writes ``model``, ``curve`` and ``report``.
    """
    folder = Folder.at(spark, output_dir)
    students = read_csv_columns(
        spark, input_path, f"{ID} bigint, {HOURS} double, {label} bigint"
    )
    students = materialize(students.withColumnRenamed(label, PASSED))
    model, split_counts = fit_pass_model(students)
    folder.write_csv("curve", compute_pass_curve(students, model))
    if model is None:
        LogisticModel.save_none(folder / "model")
        return folder.write_json("report", create_small_df(spark, [], _REPORT_SCHEMA))

    model.save(folder / "model")
    is_correct = (threshold_label(model.probability) == F.col(PASSED)).cast("int")
    report_df = split_counts.agg(
        F.sum("n_train").alias("n_train"),
        F.sum("n_test").alias("n_test"),
        F.lit(model.intercept).alias("intercept"),
        F.lit(model.coefficients[HOURS]).alias("slope"),
        (F.sum(is_correct * F.col("n_test")) / F.sum("n_test")).alias("accuracy"),
    )
    return folder.write_json("report", report_df)


def student_pass_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted pass probability at 300 points across the observed range of study hours."""
    students = read_table(spark, data_dir, "students")
    model, _ = fit_pass_model(students)
    return compute_pass_curve(students, model)


def student_formula_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each student with the fixed formula; scores are null for missing or non-finite hours."""
    probability = F.when(is_finite(HOURS), FORMULA_MODEL.probability)
    prediction = map_values(threshold_label(probability), OUTCOMES)
    students = read_table(spark, data_dir, "students")
    return students.select(
        ID, probability.alias("chance"), prediction.alias("prediction")
    )


def student_formula_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy and log loss of the fixed formula."""
    probability = FORMULA_MODEL.probability
    scored_df = filter_graded_students(
        read_table(spark, data_dir, "students")
    ).withColumns(
        {
            "actual": F.col(PASSED),
            "probability": probability,
            "predicted": threshold_label(probability),
        }
    )
    return scored_df.agg(
        F.count("*").alias("n_rows"),
        metrics.accuracy().alias("accuracy"),
        metrics.log_loss().alias("log_loss"),
    )
