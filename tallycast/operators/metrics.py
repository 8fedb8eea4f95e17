"""Model evaluation metrics.

Scalar metrics are aggregate expressions, so any number of them can be computed in one pass,
overall or per group. They default to columns named ``actual`` and ``predicted``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.numeric import clip, is_constant
from tallycast.operators.columns import with_summary
from tallycast.operators.lookup import Lookup
from tallycast.workspace import materialize

# Clip probabilities this far from 0 and 1 so that a confident wrong prediction has a finite loss.
PROBABILITY_EPSILON = 1e-15

# A confusion matrix is quadratic in the class count. Above this, the column is unlikely to be a label.
MAX_CLASSES = 10_000

CLASS_SCORES = ("precision_score", "recall_score", "f1_score")
MACRO_AVERAGE = "macro avg"
WEIGHTED_AVERAGE = "weighted avg"


def mae(actual: str = "actual", predicted: str = "predicted") -> Column:
    return F.avg(F.abs(F.col(actual) - F.col(predicted)))


def mse(actual: str = "actual", predicted: str = "predicted") -> Column:
    error = F.col(actual).cast("double") - F.col(predicted)
    return F.avg(error * error)


def rmse(actual: str = "actual", predicted: str = "predicted") -> Column:
    return F.sqrt(mse(actual, predicted))


def r2(actual: str = "actual", predicted: str = "predicted") -> Column:
    """Compute R squared. A constant target scores 1 if predicted exactly and 0 otherwise."""
    error = mse(actual, predicted)
    score = 1 - F.try_divide(error, F.var_pop(actual))
    return F.when(is_constant(actual), (error == 0).cast("double")).otherwise(score)


def accuracy(actual: str = "actual", predicted: str = "predicted") -> Column:
    return F.avg((F.col(actual) == F.col(predicted)).cast("double"))


def log_loss(actual: str = "actual", probability: str = "probability") -> Column:
    """Compute the mean of -ln(p), where p is the predicted probability of the true 0/1 label."""
    true_class_prob = F.when(F.col(actual) == 1, F.col(probability)).otherwise(
        1 - F.col(probability)
    )
    return F.avg(
        -F.log(clip(true_class_prob, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON))
    )


def mean_baseline(df: DataFrame, actual: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the target's mean and population standard deviation, and the MAE of predicting the mean."""
    means = df.groupBy(*keys).agg(F.avg(actual).alias("target_mean"))
    joined = Lookup.of(means, keys).attach(df) if keys else with_summary(df, means)
    baseline_mae = F.when(is_constant(actual), 0.0).otherwise(
        mae(actual, "target_mean")
    )
    return joined.groupBy(*keys).agg(
        F.max("target_mean").alias("target_mean"),
        F.stddev_pop(actual).alias("target_std"),
        baseline_mae.alias("baseline_mae"),
    )


def improvement_pct(error: str = "mae", baseline: str = "baseline_mae") -> Column:
    """Compute the percentage error reduction from the baseline, or null if the baseline error is 0."""
    return F.try_divide(100 * (F.col(baseline) - F.col(error)), F.col(baseline))


def with_fold_scores(predictions: DataFrame, score: Column) -> DataFrame:
    """Add each row's ``fold_score``, and the mean and population standard deviation across folds."""
    predictions = materialize(predictions)
    fold_scores = Lookup.of(
        predictions.groupBy("fold").agg(score.alias("fold_score")), ["fold"]
    )
    cv_summary = fold_scores.table.agg(
        F.avg("fold_score").alias("cv_mean"), F.stddev_pop("fold_score").alias("cv_std")
    )
    scored = fold_scores.attach(predictions).select(*predictions.columns, "fold_score")
    return with_summary(scored, cv_summary)


def confusion_matrix(df: DataFrame, classes: Sequence = ()) -> DataFrame:
    """Count rows per ``actual`` and ``predicted`` class, filling unobserved pairs with 0.

    The matrix covers every class found in either column, plus any listed in ``classes``.
    """
    observed = materialize(
        df.groupBy("actual", "predicted").agg(F.count("*").alias("n_rows"))
    )
    labels = F.array("actual", "predicted", *map(F.lit, classes))
    labels = observed.select(F.explode(labels).alias("actual")).distinct()
    if labels.count() > MAX_CLASSES:
        raise ValueError(
            f"There are more than {MAX_CLASSES} classes; is the target continuous?"
        )
    empty_cells = (
        labels.withColumn("labels", labels.agg(F.collect_list("actual")).scalar())
        .select("actual", F.explode("labels").alias("predicted"))
        .withColumn("n_rows", F.lit(0))
    )
    cells = observed.unionByName(empty_cells).groupBy("actual", "predicted")
    return materialize(cells.agg(F.sum("n_rows").alias("n_rows")))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Compute per-class support, precision, recall and F1 from a confusion matrix.

    Includes macro and weighted averages. Undefined scores are 0. The overall accuracy is repeated
    on every row.
    """
    n_rows = F.col("n_rows")
    zero = F.lit(0).cast("bigint")
    correct = F.when(F.col("actual") == F.col("predicted"), n_rows).otherwise(zero)
    actual_counts = (F.col("actual").cast("string"), n_rows, zero, correct)
    predicted_counts = (F.col("predicted").cast("string"), zero, n_rows, zero)
    count_columns = ("support", "n_predicted", "n_hits")
    per_class = (
        confusion.select(
            F.stack(F.lit(2), *actual_counts, *predicted_counts).alias(
                "class_name", *count_columns
            )
        )
        .groupBy("class_name")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    support, n_predicted, true_positives = map(F.col, count_columns)
    per_class = per_class.select(
        "class_name",
        "support",
        _divide_or_zero(true_positives, n_predicted).alias("precision_score"),
        _divide_or_zero(true_positives, support).alias("recall_score"),
        _divide_or_zero(2 * true_positives, support + n_predicted).alias("f1_score"),
    )

    weights = F.create_map(
        F.lit(MACRO_AVERAGE), F.lit(1), F.lit(WEIGHTED_AVERAGE), support
    )
    weighted = per_class.select(
        F.explode(weights).alias("class_name", "weight"), "support", *CLASS_SCORES
    )
    averages = weighted.groupBy("class_name").agg(
        F.sum("support").alias("support"),
        *(
            _divide_or_zero(F.sum(F.col(s) * F.col("weight")), F.sum("weight")).alias(s)
            for s in CLASS_SCORES
        ),
    )
    overall_accuracy = confusion.agg(
        _divide_or_zero(F.sum(correct), F.sum(n_rows))
    ).scalar()
    return per_class.unionByName(averages).withColumn("accuracy", overall_accuracy)


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
