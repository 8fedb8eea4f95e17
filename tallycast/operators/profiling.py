"""Data profiling: column types, summary statistics, duplicate counts and class distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.numeric import finite_or_null, is_constant
from tallycast.operators.columns import categorical_columns, quoted_col, numeric_columns
from tallycast.operators.lookup import Lookup
from tallycast.operators.quantiles import exact_quantiles
from tallycast.workspace import materialize, create_small_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
_STATISTICS = ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")


def column_info(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, kind and exact row, non-null and distinct counts.

    All columns are counted in one scan and one shuffle of their distinct values.
    """
    kinds = dict.fromkeys(numeric_columns(df), "numeric")
    kinds |= dict.fromkeys(categorical_columns(df), "categorical")
    fields = list(enumerate(df.schema, start=1))
    schema_df = create_small_df(
        df.sparkSession,
        [
            (f.name, position, f.dataType.simpleString(), kinds.get(f.name, "other"))
            for position, f in fields
        ],
        "column_name string, column_no int, data_type string, kind string",
    )
    unpivoted_df = _unpivot(
        df, {field.name: quoted_col(field.name).cast("string") for field in df.schema}
    )
    counts_df = (
        unpivoted_df.groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(F.col("value").isNotNull(), F.col("count"))).alias(
                "n_non_null"
            ),
            F.count("value").alias("n_distinct"),
        )
    )
    return schema_df.join(counts_df, "column_name", "left").fillna(0)


def describe(df: DataFrame) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of each numeric column.

    Null and non-finite values are excluded independently for each column.
    """
    unpivoted_df = _unpivot(
        df, {name: finite_or_null(quoted_col(name)) for name in numeric_columns(df)}
    )
    stats_df = unpivoted_df.groupBy("column_name").agg(
        F.count("value").alias("n_values"), *_summary_aggregates("value")
    )
    quartiles_df = exact_quantiles(
        unpivoted_df, "value", QUARTILES, keys=["column_name"]
    )
    summary_df = stats_df.join(quartiles_df, "column_name", "left")
    return summary_df.select("column_name", "n_values", *_STATISTICS)


def describe_approx(
    df: DataFrame, column: str, keys: Sequence[str], relative_error: float = 0.0002
) -> DataFrame:
    """Return summary statistics with approximate quartiles for one column per group.

    Runs in a single pass and shuffles only sketches. A quartile's rank error is at most
    ``relative_error`` times the group size.
    """
    percentiles = F.percentile_approx(
        column, list(QUARTILES.values()), round(1 / relative_error)
    )
    quartiles = [percentiles[index].alias(name) for index, name in enumerate(QUARTILES)]
    summary_df = df.groupBy(*keys).agg(
        F.count(column).alias("n_rows"), *_summary_aggregates(column), *quartiles
    )
    return summary_df.select(*keys, "n_rows", *_STATISTICS)


def count_duplicates(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count duplicate rows, overall or per group, comparing all columns and treating nulls as equal."""
    row_counts_df = df.groupBy(*map(quoted_col, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    n_rows = F.coalesce(F.sum("_copies"), F.lit(0))
    return row_counts_df.groupBy(*keys).agg(
        n_rows.alias("n_rows"),
        F.count("*").alias("n_distinct"),
        (n_rows - F.count("*")).alias("n_duplicates"),
        F.count_if(F.col("_copies") > 1).alias("n_repeated"),
    )


def class_counts(df: DataFrame, column: str, target: str | None = None) -> DataFrame:
    """Return the row count for each non-null class in a label column, with classes cast to string."""
    counts_df = df.groupBy(quoted_col(column).alias("class_value")).agg(
        F.count("*").alias("n_rows")
    )
    return counts_df.filter(F.col("class_value").isNotNull()).select(
        F.lit(target or column).alias("target"),
        F.col("class_value").cast("string"),
        "n_rows",
    )


def with_task_type(class_counts_df: DataFrame) -> DataFrame:
    """Add each target's number of classes and inferred task type to the output of ``class_counts``.

    The task type is inferred from cardinality alone, so a continuous target is reported as multiclass.
    """
    class_counts_df = materialize(class_counts_df)
    cardinality_df = class_counts_df.groupBy("target").agg(
        F.count("*").alias("n_classes")
    )
    n_classes = F.col("n_classes")
    task_type = (
        F.when(n_classes > 2, "multiclass")
        .when(n_classes == 2, "binary")
        .otherwise("regression")
    )
    return (
        Lookup(cardinality_df, ["target"])
        .attach(class_counts_df)
        .withColumn("task_type", task_type)
    )


def _unpivot(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    structs = [
        F.struct(F.lit(name).alias("column_name"), value.alias("value"))
        for name, value in values.items()
    ]
    return df.select(F.inline(F.array(*structs)))


def _summary_aggregates(column: str) -> list[Column]:
    has_zero_variance = is_constant(column) & (F.count(column) > 1)
    return [
        F.avg(column).alias("mean_value"),
        F.when(has_zero_variance, 0.0)
        .otherwise(F.stddev_samp(column))
        .alias("std_value"),
        F.min(column).alias("min_value"),
        F.max(column).alias("max_value"),
    ]
