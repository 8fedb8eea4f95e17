"""Helpers for validating, selecting and cleaning DataFrame columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from tallycast.functions.text import empty_to_null, trim


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping the dots and backticks that headers can contain."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with an existing column, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def strip_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.strip() for name in df.columns))


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"Missing required columns {missing}; the input has {df.columns}."
        )
    return df


def require_rows(df: DataFrame, description: str) -> DataFrame:
    if df.isEmpty():
        raise ValueError(f"There are no {description}.")
    return df


def resolve_column(df: DataFrame, name: str, keywords: Sequence[str]) -> str:
    """Return ``name`` if that column exists, otherwise the first column name containing all ``keywords``."""
    matches = [
        column
        for column in df.columns
        if all(keyword in column.lower() for keyword in keywords)
    ]
    if matches and name not in df.columns:
        return matches[0]
    require_columns(df, [name])
    return name


def select_by_header(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Select the first exact match for each header and alias it to its key in ``headers``, skipping missing ones.

    Columns are selected by position, because Spark resolves names case-insensitively and rejects ambiguous ones.
    """
    positions = {
        name: df.columns.index(header)
        for name, header in headers.items()
        if header in df.columns
    }
    positional_df = df.toDF(*(f"_{position}" for position in range(len(df.columns))))
    return positional_df.select(
        *(F.col(f"_{position}").alias(name) for name, position in positions.items())
    )


def default_column(df: DataFrame, name: str, value) -> DataFrame:
    """Add a constant column unless a column with that name already exists."""
    return df if name in df.columns else df.withColumn(name, F.lit(value))


def numeric_columns(df: DataFrame) -> list[str]:
    return _columns_of_type(df, NumericType)


def categorical_columns(df: DataFrame) -> list[str]:
    return _columns_of_type(df, StringType | BooleanType)


def trim_strings(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: trim(quoted_col(name)) for name in _columns_of_type(df, StringType)}
    )


def fill_missing(df: DataFrame) -> DataFrame:
    """Fill null and NaN numbers with 0, and null or empty strings with '0'."""
    string_columns = _columns_of_type(df, StringType)
    filled = {
        name: F.coalesce(empty_to_null(quoted_col(name)), F.lit("0"))
        for name in string_columns
    }
    return df.withColumns(filled).fillna(0)


def with_summary(df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Add the values of a single-row global aggregate to ``df`` as literal columns, avoiding a join."""
    (summary_row,) = summary_df.take(2)
    return df.withColumns(
        {
            field.name: F.lit(summary_row[field.name]).cast(field.dataType)
            for field in summary_df.schema
        }
    )


def _columns_of_type(df: DataFrame, data_type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]
