"""Model selection between a tuned decision tree and a boosted classifier for any binary target."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.scoring import threshold_label
from tallycast.models import tuning
from tallycast.models.boosting import Boosting
from tallycast.models.tabular import BoostedClassifier, TabularClassifier
from tallycast.models.trees import TreeLimits, TreeSettings
from tallycast.operators import metrics, splits
from tallycast.operators.columns import quoted_col, require_columns
from tallycast.operators.ordering import with_best_flag
from tallycast.plans.classification import TREE_GRID, TreeStudy
from tallycast.sources.folders import Folder
from tallycast.workspace import run_concurrently, materialize, create_small_df

BOOSTING = Boosting(n_trees=100, learning_rate=0.1, max_depth=3)
CLASSES = (0, 1)

# Candidate models, in tie-breaking order.
CANDIDATE_MODELS = {"tree": TabularClassifier, "boosting": BoostedClassifier}


@dataclass(frozen=True)
class ChosenClassifier:
    """The model selected by ``run_classifier_comparison``, including its feature encoding."""

    name: str
    model: TabularClassifier | BoostedClassifier

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add the positive-class probability to raw input rows."""
        if isinstance(self.model, TabularClassifier):
            return self.model.with_probability(df, of_class=1)
        return self.model.with_probability(df)

    def save(self, folder: Folder) -> None:
        self.model.save(folder / self.name)
        folder.write_rows("winner", [(self.name,)], "name string")

    @classmethod
    def load(cls, folder: Folder) -> "ChosenClassifier":
        (metadata,) = folder.read_rows("winner")
        return cls(
            metadata.name, CANDIDATE_MODELS[metadata.name].load(folder / metadata.name)
        )


def run_classifier_comparison(
    df: DataFrame,
    target: str,
    id_column: str,
    output_dir: str | None = None,
    test_share: float = 0.3,
    seed: int = splits.SEED,
    grid: Sequence[TreeSettings] = TREE_GRID,
    boosting: Boosting = BOOSTING,
    limits: TreeLimits = TreeLimits(),
) -> DataFrame:
    """Fit both models on the same split of the rows whose target is 0 or 1, and return their test predictions.

    Writes ``tree_settings``, ``confusion_tree``, ``confusion_boosting`` and the more accurate ``model``.
    If either class is missing from the training set, skips fitting and returns an empty DataFrame.
    """
    spark = df.sparkSession
    folder = Folder.at(df.sparkSession, output_dir)
    labelled_df = require_columns(df, [id_column, target]).filter(
        quoted_col(target).try_cast("double").isin(*CLASSES)
    )
    labelled_df = labelled_df.withColumn(
        target, quoted_col(target).cast("double").cast("int")
    )
    is_test = splits.Holdout.of(labelled_df, id_column, test_share, seed).is_test
    if labelled_df.filter(~is_test).select(quoted_col(target)).distinct().count() < len(
        CLASSES
    ):
        schema = (
            f"model string, id {df.schema[id_column].dataType.simpleString()}, actual int, "
            "probability double, predicted int, accuracy double, is_best boolean"
        )
        return create_small_df(spark, [], schema).withColumnRenamed("id", id_column)

    study = TreeStudy.of(labelled_df, id_column, target, test_share, seed, limits)
    (train_df, test_df), get_input = (
        splits.get_train_and_test(study.rows),
        F.col("inputs").getField,
    )

    def fit_and_score_tree() -> tuple[TabularClassifier, DataFrame]:
        best_settings = tuning.winning_settings(study.grid_scores(grid))
        folder.write_json(
            "tree_settings",
            create_small_df(spark, [astuple(best_settings)], tuning.SETTINGS_SCHEMA),
        )
        model = study.fit(best_settings)
        return model, test_df.withColumn(
            "probability", model.tree.probability(study.features(), 1)
        )

    def fit_and_score_boosting() -> tuple[BoostedClassifier, DataFrame]:
        model = BoostedClassifier.fit(
            study.rows.select("inputs.*"), train_df, "id", "actual", boosting, get_input
        )
        return model, model.with_probability(test_df, get_input)

    models, scored_dfs = zip(
        *run_concurrently(spark, [fit_and_score_tree, fit_and_score_boosting]),
        strict=True,
    )
    columns = (
        "id",
        "actual",
        "probability",
        threshold_label(F.col("probability")).alias("predicted"),
    )
    tree_df, boosting_df = (
        scored.select(F.lit(i).alias("model_no"), *columns)
        for i, scored in enumerate(scored_dfs)
    )
    predictions_df = materialize(tree_df.union(boosting_df))
    for model_no, name in enumerate(CANDIDATE_MODELS):
        model_predictions_df = predictions_df.filter(F.col("model_no") == model_no)
        folder.write_csv(
            f"confusion_{name}", metrics.confusion_matrix(model_predictions_df, CLASSES)
        )

    scores_df = materialize(
        predictions_df.groupBy("model_no").agg(metrics.accuracy().alias("accuracy"))
    )
    scores_df = with_best_flag(scores_df, "model_no", -F.col("accuracy"))
    best_index = scores_df.filter("is_best").first().model_no
    ChosenClassifier(list(CANDIDATE_MODELS)[best_index], models[best_index]).save(
        folder / "model"
    )
    result_df = predictions_df.join(F.broadcast(scores_df), "model_no")
    name = F.get(F.lit(list(CANDIDATE_MODELS)), "model_no").alias("model")
    return result_df.select(name, F.col("id").alias(id_column), *result_df.columns[2:])
