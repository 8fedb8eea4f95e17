"""Data profiling, gradient-boosted regression and model diagnostics for numeric tables."""

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.numeric import all_finite, is_constant
from tallycast.functions.scoring import map_values
from tallycast.models.boosting import BoostedModel, Boosting
from tallycast.models.training import feature_array
from tallycast.operators import inspection, metrics, profiling, splits
from tallycast.operators.columns import (
    quoted_col,
    numeric_columns,
    require_columns,
    with_summary,
)
from tallycast.operators.ordering import head, top_n
from tallycast.sources.folders import Folder
from tallycast.workspace import run_concurrently, materialize, create_small_df

# Hyperparameters for the main model and for cross-validation, and the train/test split seed.
MAIN_BOOSTING = Boosting(n_trees=500, learning_rate=0.1)
CROSS_VALIDATED_BOOSTING = Boosting(n_trees=200, learning_rate=0.05)
SPLIT_SEED = 0

N_FOLDS = 5
N_PERMUTATIONS = 30
N_TOP_FEATURES = 3


@dataclass(frozen=True)
class RegressionTable:
    """A regression dataset containing only rows whose features and target are all finite.

    Rows are projected to ``id``, the ``inputs`` array and ``actual``, so source column names cannot
    collide with the columns added here.
    """

    rows: DataFrame
    feature_names: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, id_column: str, target: str) -> "RegressionTable":
        """Build a dataset using all numeric columns except the ID and target as features."""
        numeric_cols = numeric_columns(require_columns(df, [id_column, target]))
        feature_cols = [
            name for name in numeric_cols if name not in (id_column, target)
        ]
        if target not in numeric_cols or not feature_cols:
            raise ValueError(
                f"'{target}' and at least one other column must be numeric."
            )
        valid_df = df.filter(all_finite(map(quoted_col, [*feature_cols, target])))
        rows = valid_df.select(
            quoted_col(id_column),
            feature_array(feature_cols),
            quoted_col(target).cast("double"),
        )
        return cls(rows.toDF("id", "inputs", "actual"), feature_cols)

    def fit(self, boosting: Boosting = MAIN_BOOSTING) -> "BoostedFit":
        """Fit a boosted model using an 80/20 train/test split."""
        train_df, test_df = splits.get_train_and_test(
            splits.train_test_split(self.rows, "id", seed=SPLIT_SEED)
        )
        return BoostedFit(
            self.feature_names,
            train_df,
            test_df,
            _fit_boosted_model(train_df, boosting),
        )

    def cross_validate(
        self, boosting: Boosting = CROSS_VALIDATED_BOOSTING
    ) -> DataFrame:
        """Return out-of-fold predictions for five contiguous folds, with per-fold and mean MAE."""

        def fit_and_predict(train_df: DataFrame, validation_df: DataFrame) -> DataFrame:
            scored_df = _fit_boosted_model(train_df, boosting).predict(
                validation_df, F.col("inputs")
            )
            return scored_df.select("id", "fold", "actual", "predicted")

        folds_df = splits.with_folds(self.rows, ["id"], N_FOLDS)
        scored_df = metrics.with_fold_scores(
            splits.cross_val_predict(folds_df, fit_and_predict), metrics.mae()
        )
        return scored_df.drop("cv_std").withColumnsRenamed(
            {"fold_score": "fold_mae", "cv_mean": "cv_mae"}
        )


def _fit_boosted_model(train_df: DataFrame, boosting: Boosting) -> BoostedModel:
    return BoostedModel.fit(train_df, "id", F.col("inputs"), "actual", boosting)


@dataclass(frozen=True)
class BoostedFit:
    """A fitted boosted model with its training and test sets."""

    feature_names: Sequence[str]
    train: DataFrame
    test: DataFrame
    model: BoostedModel

    def predict(self, df: DataFrame) -> DataFrame:
        return self.model.predict(df, F.col("inputs"))

    def split_sizes(self) -> DataFrame:
        return (
            self.train.union(self.test)
            .groupBy("is_test")
            .agg(F.count("*").alias("n_rows"))
        )

    def feature_importance(self) -> DataFrame:
        """Rank features by split gain and report their absolute correlation with the target."""
        importances = self.model.importances(
            self.train.sparkSession, self.feature_names
        )
        # With a constant target, any splits are artifacts of floating-point error.
        if self.train.agg(is_constant("actual")).first()[0]:
            importances = dict.fromkeys(importances, 0.0)
        stddev_product = F.stddev_pop("value") * F.stddev_pop("actual")
        correlation = F.abs(
            F.try_divide(F.covar_pop("value", "actual"), stddev_product)
        )
        correlation = F.when(
            is_constant("value") | is_constant("actual"), 0.0
        ).otherwise(correlation)
        features_df = (
            self.train.select("actual", F.posexplode("inputs").alias("at", "value"))
            .groupBy(F.get(F.lit(list(importances)), "at").alias("feature"))
            .agg(correlation.alias("abs_correlation"))
            .withColumn("importance", map_values(F.col("feature"), importances))
        )
        ranked_df = top_n(
            features_df, [F.desc("importance"), "feature"], len(importances)
        )
        is_top = (F.col("place") <= N_TOP_FEATURES).alias("is_top_three")
        return ranked_df.select(
            "feature", "importance", "place", is_top, "abs_correlation"
        )

    def permutation_importance(self, n_repeats: int = N_PERMUTATIONS) -> DataFrame:
        return inspection.permutation_importance(
            self.test,
            self.feature_names,
            self.predict,
            n_repeats,
            swap_effects=self.model.swap_effects,
        )

    def staged_loss(self) -> DataFrame:
        """Return train and test MSE after each boosting round. Rising test loss indicates overfitting."""
        train_losses, test_losses = (
            self.model.staged_losses(split_df, F.col("inputs"), "actual")
            for split_df in (self.train, self.test)
        )
        stages = zip(itertools.count(1), train_losses, test_losses)
        schema = "round_no int, train_loss double, test_loss double"
        variance_df = self.train.agg(F.var_pop("actual").alias("train_variance"))
        return with_summary(
            create_small_df(self.train.sparkSession, stages, schema), variance_df
        )


def run_boosted_regression(
    df: DataFrame,
    target: str,
    id_column: str,
    output_dir: str | None = None,
    boosting: Boosting = MAIN_BOOSTING,
    cross_validated_boosting: Boosting = CROSS_VALIDATED_BOOSTING,
) -> DataFrame:
    """Fit a boosted regression of ``target`` and return test predictions with evaluation metrics.

    Every row includes the test metrics, the mean-baseline metrics and the cross-validated MAE. Writes
    ``first_rows``, ``columns``, ``statistics``, ``duplicates``, ``split_sizes``,
    ``feature_importance``, ``permutation_importance``, ``staged_loss`` and ``model``.
    """
    folder = Folder.at(df.sparkSession, output_dir)
    dataset = RegressionTable.of(df, id_column, target)

    def write_reports(**report_builders: Callable[[], DataFrame]) -> None:
        def write_report(name: str) -> None:
            folder.write_csv(name, report_builders[name]())

        run_concurrently(
            folder.spark, [partial(write_report, name) for name in report_builders]
        )

    def profile_input() -> None:
        write_reports(
            first_rows=lambda: head(df, [quoted_col(id_column)]),
            columns=lambda: profiling.column_info(df),
            statistics=lambda: profiling.describe(df.drop(id_column)),
            duplicates=lambda: profiling.count_duplicates(df.drop(id_column)),
        )

    def fit_and_explain() -> DataFrame:
        fit = dataset.fit(boosting)
        fit.model.save(folder / "model")
        write_reports(
            split_sizes=fit.split_sizes,
            feature_importance=fit.feature_importance,
            permutation_importance=fit.permutation_importance,
            staged_loss=fit.staged_loss,
        )
        return materialize(fit.predict(fit.test).select("id", "actual", "predicted"))

    tasks = [
        fit_and_explain,
        lambda: dataset.cross_validate(cross_validated_boosting),
        profile_input,
    ]
    test_df, cv_df, _ = run_concurrently(folder.spark, tasks)
    metrics_df = test_df.agg(
        metrics.mae().alias("mae"),
        metrics.rmse().alias("rmse"),
        metrics.r2().alias("r2"),
    )
    result_df = with_summary(
        with_summary(test_df, metrics_df), metrics.mean_baseline(dataset.rows, "actual")
    )
    result_df = result_df.withColumn("improvement_pct", metrics.improvement_pct())
    result_df = with_summary(result_df, cv_df.agg(F.max("cv_mae").alias("cv_mae")))
    return result_df.withColumnRenamed("id", id_column)
