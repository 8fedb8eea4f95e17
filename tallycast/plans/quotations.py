"""Predicting quote-to-order conversion with the sales team's heuristic and a tuned decision tree."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.scoring import map_values, rule_score, threshold_label
from tallycast.models.tabular import TabularClassifier
from tallycast.models.trees import TreeSettings
from tallycast.models.tuning import winning_settings
from tallycast.operators import metrics, profiling, splits
from tallycast.operators.encoding import Preprocessor
from tallycast.plans.classification import N_FOLDS, TreeStudy, run_tree_classification
from tallycast.plans.comparison import run_classifier_comparison
from tallycast.sources.folders import Folder
from tallycast.sources.tables import read_table

ID, TARGET = "quote_id", "order_success"
LOST, WON = 0, 1

# Heuristic rule: one point each for a small quote, a direct buyer, a favoured manufacturer and
# an existing purchase order. A score of two or more predicts an order.
SMALL_QUOTE_THRESHOLD = 50_000
DIRECT_BUYERS = ("End User", "Contractor")
FAVOURED_MANUFACTURERS = ("Brindlewick Forge", "Ostrelle")
ORDER_SCORE_THRESHOLD = 2


def _read_quotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotations")


def _is_decided() -> Column:
    return F.col(TARGET).isin(LOST, WON)


def _read_decided_quotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_quotations(spark, data_dir).filter(_is_decided())


def with_rule_label(quotations: DataFrame) -> DataFrame:
    score = rule_score(
        [
            F.col("quote_value") < SMALL_QUOTE_THRESHOLD,
            F.col("company_type").isin(*DIRECT_BUYERS),
            F.col("manufacturer").isin(*FAVOURED_MANUFACTURERS),
            F.col("po_amount") > 0,
        ]
    )
    label = (score >= ORDER_SCORE_THRESHOLD).cast("int")
    return quotations.withColumns({"rule_score": score, "rule_label": label})


def quotation_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, model role, and non-null and distinct counts."""
    column_info = profiling.column_info(_read_quotations(spark, data_dir))
    role = map_values(F.col("column_name"), {ID: "id", TARGET: "target"})
    role = F.coalesce(role, F.lit("feature")).alias("column_role")
    return column_info.select(
        "column_name",
        "column_no",
        "data_type",
        "kind",
        role,
        "n_rows",
        "n_non_null",
        "n_distinct",
    )


def quotation_rule_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based score and predicted label for each quotation."""
    return with_rule_label(_read_quotations(spark, data_dir)).select(
        ID, "rule_score", "rule_label"
    )


def quotation_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of rule-based labels against actual outcomes."""
    closed_quotations = with_rule_label(
        _read_quotations(spark, data_dir).dropna(subset=TARGET)
    )
    predicted = F.col("rule_label").cast("bigint").alias("predicted")
    return metrics.confusion_matrix(
        closed_quotations.select(F.col(TARGET).alias("actual"), predicted)
    )


def quotation_rule_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a surrogate tree to the rule's labels and return its nodes to show which conditions matter."""
    rule_labelled = with_rule_label(_read_quotations(spark, data_dir)).drop(
        TARGET, "rule_score"
    )
    return (
        TreeStudy.of(rule_labelled, ID, "rule_label")
        .fit(TreeSettings())
        .describe(spark)
    )


def quotation_preprocess(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit ``preprocessor`` on the training rows, save it and encode all quotations as sparse features."""
    quotations = _read_quotations(spark, data_dir)
    is_test = splits.Holdout.of(quotations.filter(_is_decided()), ID).is_test
    subset = F.when(
        _is_decided(), F.when(is_test, "test").otherwise("train")
    ).otherwise("open")
    preprocessor = Preprocessor.fit(
        quotations.filter(subset == "train").drop(ID, TARGET)
    )
    preprocessor.save(Folder.at(spark, output_dir) / "preprocessor")
    entries = preprocessor.entries(
        quotations.withColumn("subset", subset), keep=[ID, "subset"]
    )
    return entries.select(
        ID, "feature_index", "feature_name", "feature_value", "subset"
    )


def quotation_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the decided quotations to five folds, stratified by outcome."""
    decided = _read_decided_quotations(spark, data_dir).select(ID, TARGET)
    return splits.with_folds(decided, [ID], N_FOLDS, stratify_by=TARGET)


def quotation_tree_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a grid of 24 tree configurations by five-fold cross-validation on the training set."""
    return TreeStudy.of(
        _read_decided_quotations(spark, data_dir), ID, TARGET
    ).grid_scores()


def quotation_tree_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune, evaluate, save and describe a decision tree that predicts which quotations are won."""
    decided = _read_decided_quotations(spark, data_dir).withColumn(
        TARGET, F.col(TARGET).cast("int")
    )
    return run_tree_classification(decided, TARGET, ID, output_dir)


def quotation_saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload the tuned tree, then predict the win probability of each open quotation.

    ``fitted_probability`` comes from the in-memory model, to verify the save/load round trip.
    """
    study = TreeStudy.of(_read_decided_quotations(spark, data_dir), ID, TARGET)
    fitted_model = study.fit(winning_settings(study.grid_scores()))
    model_folder = Folder.at(spark, output_dir) / "model"
    fitted_model.save(model_folder)

    open_quotations = _read_quotations(spark, data_dir).filter(F.col(TARGET).isNull())
    open_quotations = TabularClassifier.load(model_folder).with_probability(
        open_quotations, WON, "win_probability"
    )
    open_quotations = fitted_model.with_probability(
        open_quotations, WON, "fitted_probability"
    )
    predicted = threshold_label(F.col("win_probability")).alias("predicted")
    return open_quotations.select(
        ID, "win_probability", predicted, "fitted_probability"
    )


def classifier_comparison_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare a tuned tree and a boosted classifier on a 30% holdout and keep the better model."""
    return run_classifier_comparison(
        _read_quotations(spark, data_dir), TARGET, ID, output_dir
    )
