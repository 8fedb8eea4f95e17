"""Feature preprocessing: label encoding, standard scaling and one-hot encoding."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.numeric import finite_or_null, is_constant
from tallycast.functions.scoring import one_hot
from tallycast.functions.text import empty_to_null
from tallycast.operators.columns import (
    categorical_columns,
    quoted_col,
    numeric_columns,
    require_columns,
)
from tallycast.operators.lookup import Lookup
from tallycast.operators.ordering import with_row_index
from tallycast.sources.folders import Folder

# One-hot encoding adds a feature per category. Cardinality above this limit suggests an id column.
MAX_MODEL_FEATURES = 10_000


def build_label_codes(df: DataFrame, column: str, code_column: str) -> DataFrame:
    """Map a column's distinct non-null values to zero-based codes, in sorted order.

    The mapping is a DataFrame, so it scales to any cardinality. The codes are plain numbers, so
    tree models split them by threshold.
    """
    return with_row_index(df.select(column).dropna().distinct(), [column], code_column)


def label_encode(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the code from a ``build_label_codes`` table. Unseen values get null."""
    return Lookup(codes, codes.columns[:1]).attach(df)


def label_decode(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the original value for each row's code."""
    return Lookup(codes, codes.columns[1:]).attach(df)


@dataclass(frozen=True)
class OrdinalEncoder:
    """Builds a feature vector of unscaled numeric columns followed by ordinal category codes.

    Codes follow each column's sort order. Missing numbers are imputed as 0 and missing categories
    as the string '0'. Unseen categories are encoded as -1.
    """

    numeric: list[str]
    codes: dict[str, DataFrame]

    @classmethod
    def fit(cls, features: DataFrame) -> "OrdinalEncoder":
        def fit_codes(name: str) -> DataFrame:
            return build_label_codes(
                features.select(_category(quoted_col(name))), "_category", "_code"
            )

        return cls(
            numeric_columns(features),
            {name: fit_codes(name) for name in categorical_columns(features)},
        )

    def with_vector(
        self, df: DataFrame, output: str, column: Callable[[str], Column] = quoted_col
    ) -> DataFrame:
        numeric_values = [
            F.coalesce(finite_or_null(column(name)), F.lit(0.0))
            for name in self.numeric
        ]
        encoded = df.withColumn(output, F.array(*numeric_values).cast("array<double>"))
        for name, codes in self.codes.items():
            encoded = label_encode(
                encoded.withColumn("_category", _category(column(name))), codes
            )
            code = F.coalesce("_code", F.lit(-1)).cast("double")
            encoded = encoded.withColumn(output, F.array_append(output, code)).drop(
                "_category", "_code"
            )
        return encoded

    def save(self, folder: Folder) -> None:
        columns = [(self.numeric, list(self.codes))]
        folder.write_rows(
            "columns", columns, "numbers array<string>, categories array<string>"
        )
        for index, codes in enumerate(self.codes.values()):
            folder.write_table(f"codes_{index}", codes)

    @classmethod
    def load(cls, folder: Folder) -> "OrdinalEncoder":
        ((numeric, categorical),) = folder.read_rows("columns")
        return cls(
            numeric,
            {
                name: folder.read_table(f"codes_{index}")
                for index, name in enumerate(categorical)
            },
        )


@dataclass(frozen=True)
class StandardScaler:
    """Standardizes columns by the mean and population standard deviation of their finite values."""

    moments: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "StandardScaler":
        values = [finite_or_null(quoted_col(name)) for name in columns]
        aggregates = [
            F.array(F.avg(v), F.when(~is_constant(v), F.stddev_pop(v))) for v in values
        ]
        stats = df.agg(*aggregates).first() if columns else []
        return cls(
            {
                name: (mean or 0.0, std or 0.0)
                for name, (mean, std) in zip(columns, stats)
            }
        )

    def scaled(self, name: str, column: Callable[[str], Column] = quoted_col) -> Column:
        """Return the z-score: 0 for a zero-variance column, null for a non-finite value."""
        mean, std = self.moments[name]
        value = finite_or_null(column(name))
        return (value - mean) / std if std else F.when(value.isNotNull(), 0.0)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.scaled(name) for name in self.moments})


@dataclass(frozen=True)
class Preprocessor:
    """Standardizes numeric columns, then one-hot encodes the categories seen in training.

    Missing numbers get a z-score of 0 (mean imputation). Missing and unseen categories are
    encoded as all zeros.
    """

    scaler: StandardScaler
    categorical: list[str]
    categories: Lookup

    @classmethod
    def fit(cls, features: DataFrame) -> "Preprocessor":
        """Fit on all columns of ``features``, split into numeric and categorical by data type."""
        numeric = numeric_columns(features)
        categorical = categorical_columns(features)
        if not numeric and not categorical:
            raise ValueError(
                f"None of the columns {features.columns} is numeric or categorical."
            )
        join_keys = ["column_no", "category"]
        categories = (
            features.select(_explode_categories(categorical)).dropna().distinct()
        )
        indicators = with_row_index(categories, join_keys, "position").select(
            *join_keys,
            (F.col("position") + len(numeric)).cast("int").alias("feature_index"),
        )
        return cls(
            StandardScaler.fit(features, numeric),
            categorical,
            Lookup(indicators, join_keys),
        )

    @property
    def numeric(self) -> list[str]:
        return list(self.scaler.moments)

    @property
    def columns(self) -> list[str]:
        return self.numeric + self.categorical

    def entries(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return features in sparse long format: a row per numeric column and matched category."""
        require_columns(df, self.columns)
        matched = self.categories.attach(
            df.select(*keep, _explode_categories(self.categorical)), "inner"
        )
        name = F.concat_ws(
            "_", F.get(_text_array(self.categorical), "column_no"), "category"
        )
        indicators = matched.select(*keep, "feature_index", name, F.lit(1.0))
        z_scores = df.select(
            *keep,
            F.posexplode(_standard_scores(self.scaler)).alias(
                "feature_index", "feature_value"
            ),
        )
        name = F.get(_text_array(self.numeric), "feature_index").alias("feature_name")
        return z_scores.select(*keep, "feature_index", name, "feature_value").union(
            indicators
        )

    def feature_names(self) -> list[str]:
        """Return the feature names in the order used by ``vector``."""
        categories = self._listed_categories.items()
        return self.numeric + [
            f"{name}_{value}" for name, values in categories for value in values
        ]

    def vector(
        self,
        rescale_on: DataFrame | None = None,
        column: Callable[[str], Column] = quoted_col,
    ) -> Column:
        """Assemble all features into a dense array. ``column`` resolves an input column by name.

        ``rescale_on`` refits the scaler on a fold's training split. The one-hot encoding needs no
        refit: a category absent from that split gives a constant feature that no model can use.
        """
        scaler = (
            self.scaler
            if rescale_on is None
            else StandardScaler.fit(rescale_on, self.numeric)
        )
        categories = self._listed_categories.items()
        indicators = [
            one_hot(column(name).cast("string"), values) for name, values in categories
        ]
        return F.concat(_standard_scores(scaler, column), *indicators)

    def save(self, folder: Folder) -> None:
        columns = [(name, *moments) for name, moments in self.scaler.moments.items()]
        columns += [(name, None, None) for name in self.categorical]
        folder.write_rows(
            "columns", columns, "column_name string, mean double, deviation double"
        )
        folder.write_table("categories", self.categories.table)

    @classmethod
    def load(cls, folder: Folder) -> "Preprocessor":
        columns = folder.read_rows("columns")
        return cls(
            StandardScaler(
                {name: (mean, std) for name, mean, std in columns if mean is not None}
            ),
            [name for name, mean, _ in columns if mean is None],
            Lookup(folder.read_table("categories"), ["column_no", "category"]),
        )

    @cached_property
    def _listed_categories(self) -> dict[str, list[str]]:
        category_rows = self.categories.table.orderBy("feature_index").take(
            MAX_MODEL_FEATURES + 1
        )
        if len(category_rows) > MAX_MODEL_FEATURES:
            raise ValueError(
                f"{self.categorical} hold over {MAX_MODEL_FEATURES} categories; "
                "drop or label-encode the columns that are ids."
            )
        categories_by_column = {}
        for row in category_rows:
            categories_by_column.setdefault(self.categorical[row.column_no], []).append(
                row.category
            )
        return categories_by_column


def _standard_scores(
    scaler: StandardScaler, column: Callable[[str], Column] = quoted_col
) -> Column:
    z_scores = [
        F.coalesce(scaler.scaled(name, column), F.lit(0.0)) for name in scaler.moments
    ]
    return F.array(*z_scores).cast("array<double>")


def _category(value: Column) -> Column:
    return F.coalesce(empty_to_null(value.cast("string")), F.lit("0")).alias(
        "_category"
    )


def _explode_categories(columns: Sequence[str]) -> Column:
    values = F.array(*(quoted_col(name).cast("string") for name in columns)).cast(
        "array<string>"
    )
    return F.posexplode(values).alias("column_no", "category")


def _text_array(values: list[str]) -> Column:
    return F.lit(values).cast("array<string>")
