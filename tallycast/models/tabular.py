"""Classifiers bundled with the feature encoding they were trained with."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.models.boosting import LOGISTIC, BoostedModel, Boosting
from tallycast.models.trees import Tree
from tallycast.operators.columns import quoted_col, require_columns, unique_column_name
from tallycast.operators.encoding import OrdinalEncoder, Preprocessor
from tallycast.sources.folders import Folder


@dataclass(frozen=True)
class TabularClassifier:
    preprocessor: Preprocessor
    tree: Tree

    def with_probability(
        self, df: DataFrame, of_class, name: str = "probability"
    ) -> DataFrame:
        """Add the probability of ``of_class`` for each raw row, taken from the class proportions in its leaf."""
        probability = self.tree.probability(self.preprocessor.vector(), of_class)
        return require_columns(df, self.preprocessor.columns).withColumn(
            name, probability
        )

    def with_prediction(self, df: DataFrame, name: str = "predicted") -> DataFrame:
        prediction = self.tree.predict(self.preprocessor.vector())
        return require_columns(df, self.preprocessor.columns).withColumn(
            name, prediction
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the tree's nodes with feature names. Thresholds on numeric features are z-scores."""
        return self.tree.describe(spark, self.preprocessor.feature_names())

    def save(self, folder: Folder) -> None:
        self.preprocessor.save(folder / "preprocessor")
        self.tree.save(folder / "tree")

    @classmethod
    def load(cls, folder: Folder) -> "TabularClassifier":
        return cls(
            Preprocessor.load(folder / "preprocessor"), Tree.load(folder / "tree")
        )


@dataclass(frozen=True)
class BoostedClassifier:
    """A gradient-boosted classifier for a 0/1 label. ``get_column`` resolves an input column by name."""

    encoder: OrdinalEncoder
    model: BoostedModel

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        train_df: DataFrame,
        id_column: str,
        label: str,
        boosting: Boosting,
        get_column: Callable[[str], Column] = quoted_col,
    ) -> "BoostedClassifier":
        """Fit the encoder on ``features_df``, which defines the inputs, and the model on ``train_df``."""
        encoder = OrdinalEncoder.fit(features_df)
        encoded_col = unique_column_name(train_df, "encoded")
        encoded_df = encoder.with_vector(train_df, encoded_col, get_column)
        return cls(
            encoder,
            BoostedModel.fit(
                encoded_df, id_column, F.col(encoded_col), label, boosting, LOGISTIC
            ),
        )

    def with_probability(
        self, df: DataFrame, get_column: Callable[[str], Column] = quoted_col
    ) -> DataFrame:
        encoded_col = unique_column_name(df, "encoded")
        return self.model.predict(
            self.encoder.with_vector(df, encoded_col, get_column),
            F.col(encoded_col),
            "probability",
        ).drop(encoded_col)

    def save(self, folder: Folder) -> None:
        self.encoder.save(folder / "encoder")
        self.model.save(folder)

    @classmethod
    def load(cls, folder: Folder) -> "BoostedClassifier":
        return cls(OrdinalEncoder.load(folder / "encoder"), BoostedModel.load(folder))
