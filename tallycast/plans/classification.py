"""Tune, evaluate, save and describe a decision tree classifier for any table."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.models import tuning
from tallycast.models.tabular import TabularClassifier
from tallycast.models.trees import Tree, TreeLimits, TreeSettings
from tallycast.operators import metrics, profiling, splits
from tallycast.operators.columns import (
    quoted_col,
    require_columns,
    require_rows,
    with_summary,
)
from tallycast.operators.encoding import Preprocessor
from tallycast.sources.folders import Folder
from tallycast.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)

# Hyperparameter grid (criterion, max depth, min rows to split) and number of cross-validation folds.
TREE_GRID = tuning.settings_grid(["gini", "entropy"], [0, 3, 5, 7], [2, 4, 6])
N_FOLDS = 5


@dataclass(frozen=True)
class TreeStudy:
    """A labelled dataset with its train/test split and a preprocessor fitted on the training set.

    ``rows`` has the columns ``id``, ``actual``, ``is_test`` and ``inputs``. Features are nested in
    the ``inputs`` struct so that source column names cannot collide with columns added here.
    """

    rows: DataFrame
    preprocessor: Preprocessor
    limits: TreeLimits

    @classmethod
    def of(
        cls,
        df: DataFrame,
        id_column: str,
        target: str,
        test_share: float = splits.TEST_FRACTION,
        seed: int = splits.SEED,
        limits: TreeLimits = TreeLimits(),
    ) -> "TreeStudy":
        """Build a study using all columns except the id and target as features. Drops unlabelled rows."""
        require_columns(df, [id_column, target])
        inputs = F.struct(
            *(
                quoted_col(name)
                for name in df.columns
                if name not in (id_column, target)
            )
        )
        labelled_df = df.select(quoted_col(id_column), quoted_col(target), inputs).toDF(
            "id", "actual", "inputs"
        )
        labelled_df = require_rows(
            labelled_df.dropna(subset="actual"), f"rows with a '{target}'"
        )
        split_df = materialize(
            splits.train_test_split(labelled_df, "id", test_share, seed)
        )
        train_df, _ = splits.get_train_and_test(split_df)
        return cls(split_df, Preprocessor.fit(train_df.select("inputs.*")), limits)

    def features(self, rescale_on: DataFrame | None = None) -> Column:
        """Return the feature array column, refitting the scaler on ``rescale_on`` if given."""
        inputs_df = None if rescale_on is None else rescale_on.select("inputs.*")
        return self.preprocessor.vector(inputs_df, column=F.col("inputs").getField)

    def grid_scores(self, grid: Sequence[TreeSettings] = TREE_GRID) -> DataFrame:
        """Return each grid candidate's accuracy on stratified folds of the training set, flagging the best."""
        train_df, _ = splits.get_train_and_test(self.rows)
        return tuning.with_winner(
            self._fold_scores(train_df, grid), "accuracy", higher_is_better=True
        )

    def cross_validate(self, settings: TreeSettings) -> DataFrame:
        """Cross-validate on all rows and return one row with the mean and population stddev of accuracy."""
        full_data_study = replace(
            self, preprocessor=Preprocessor.fit(self.rows.select("inputs.*"))
        )
        return full_data_study._fold_scores(self.rows, [settings]).agg(
            F.avg("accuracy").alias("cv_mean"), F.stddev_pop("accuracy").alias("cv_std")
        )

    def fit(self, settings: TreeSettings) -> TabularClassifier:
        train_df, _ = splits.get_train_and_test(self.rows)
        tree = Tree.fit(
            train_df, "id", self.features(), "actual", settings, self.limits
        )
        return TabularClassifier(self.preprocessor, tree)

    def _fold_scores(self, df: DataFrame, grid: Sequence[TreeSettings]) -> DataFrame:
        folds_df = splits.with_folds(df, ["id"], N_FOLDS, stratify_by="actual")
        metric_exprs = {"accuracy": metrics.accuracy()}
        return tuning.grid_scores(
            folds_df, "id", self.features, "actual", grid, self.limits, **metric_exprs
        )


def run_tree_classification(
    df: DataFrame,
    target: str,
    id_column: str,
    output_dir: str | None = None,
    tune: bool = True,
    test_share: float = splits.TEST_FRACTION,
    seed: int = splits.SEED,
    grid: Sequence[TreeSettings] = TREE_GRID,
    limits: TreeLimits = TreeLimits(),
) -> DataFrame:
    """Fit a decision tree for ``target`` and return predictions for the held-out ``test_share`` of rows.

    Every row includes the tree's hyperparameters, test accuracy and cross-validated accuracy.
    Writes ``classes``, ``grid_scores``, ``confusion_matrix``, ``class_scores``, ``nodes`` and
    ``model``. If ``tune`` is false, only the default hyperparameters are evaluated.
    """
    folder = Folder.at(df.sparkSession, output_dir)
    study = TreeStudy.of(df, id_column, target, test_share, seed, limits)
    log.info("Numeric features: %s", study.preprocessor.numeric)
    log.info("Categorical features: %s", study.preprocessor.categorical)
    scores_df = study.grid_scores(grid if tune else [TreeSettings()])
    best_settings = tuning.winning_settings(scores_df)

    def write_reports() -> None:
        folder.write_csv("grid_scores", scores_df)
        class_counts_df = profiling.class_counts(study.rows, "actual", target)
        folder.write_csv("classes", profiling.with_task_type(class_counts_df))

    def fit_and_evaluate() -> DataFrame:
        model = study.fit(best_settings)
        model.save(folder / "model")
        folder.write_csv("nodes", model.describe(folder.spark))

        predicted = model.tree.predict(study.features())
        predicted = predicted.cast(df.schema[target].dataType).alias("predicted")
        _, test_df = splits.get_train_and_test(study.rows)
        test_df = materialize(
            test_df.select(F.col("id").alias(id_column), "actual", predicted)
        )
        confusion_df = metrics.confusion_matrix(test_df)
        folder.write_csv("confusion_matrix", confusion_df)
        folder.write_csv("class_scores", metrics.classification_report(confusion_df))
        return test_df

    steps = [
        fit_and_evaluate,
        lambda: study.cross_validate(best_settings),
        write_reports,
    ]
    test_df, cv_summary_df, _ = run_concurrently(folder.spark, steps)
    result_df = test_df.withColumns(
        {name: F.lit(value) for name, value in asdict(best_settings).items()}
    )
    result_df = with_summary(
        result_df, test_df.agg(metrics.accuracy().alias("test_accuracy"))
    )
    return with_summary(result_df, cv_summary_df)
