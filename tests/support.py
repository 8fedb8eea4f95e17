"""Helpers for building small inputs and comparing results."""

import hashlib
import math
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.workspace import create_small_df


@cache
def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted by all columns."""
    return [tuple(row) for row in df.orderBy(*range(1, len(df.columns) + 1)).collect()]


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(list(sort_columns or df.columns[:1]), ignore_index=True)
    )


def evaluate_expression(spark, column_fn, values: list, data_type: str) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_small_df(spark, enumerate(values), f"place int, value {data_type}")
    results = df.select("place", column_fn(F.col("value")).alias("result")).toArrow()
    return results.sort_by("place")["result"].to_pylist()


def write_table(output_dir: Path, name: str, columns: dict | pa.Table) -> str:
    pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


def write_invoices_table(output_dir: Path, rows: list[tuple]) -> str:
    """Write an invoices table from ``(date, customer, amount[, branch])`` tuples."""
    columns = {
        "row_id": list(range(len(rows))),
        "inv_no": ["1"] * len(rows),
        "inv_date": [row[0] for row in rows],
        "customer_name": [row[1] for row in rows],
        "document_total": [str(row[2]) for row in rows],
        "branch": [row[3] if len(row) > 3 else "Main" for row in rows],
    }
    return write_table(output_dir, "invoices", columns)


def read_result(folder, name: str) -> pd.DataFrame:
    """Read a result's CSV part files with pandas, as an external consumer would."""
    parts = [
        pd.read_csv(part) for part in sorted(Path(folder.path, name).glob("*.csv"))
    ]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def hash_ids(ids: pd.Series, seed: int = 42) -> pd.Series:
    return ids.map(lambda value: hashlib.md5(f"{seed}:{value}".encode()).hexdigest())


def reference_train_test_split(
    df: pd.DataFrame, id_column: str, seed: int = 42
) -> list[pd.DataFrame]:
    """Return an 80/20 train/test split by hashed ID, with each split sorted by ID."""
    shuffled_df = df.iloc[np.argsort(hash_ids(df[id_column], seed).to_numpy())]
    n_test = math.ceil(len(df) / 5)
    splits = shuffled_df.iloc[n_test:], shuffled_df.iloc[:n_test]
    return [split.sort_values(id_column, ignore_index=True) for split in splits]


def fit_least_squares(train_df: pd.DataFrame, features, label: str) -> np.ndarray:
    return np.linalg.lstsq(
        build_design_matrix(train_df, features), train_df[label].to_numpy(float)
    )[0]


def build_design_matrix(df: pd.DataFrame, features) -> np.ndarray:
    return np.column_stack([np.ones(len(df)), df[list(features)].to_numpy(float)])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats within a tolerance."""

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    sort_columns = [
        name
        for name, data_type in get_column_types(actual)
        if not pa.types.is_floating(data_type)
    ]
    left, right = (
        table.sort_by([(name, "ascending") for name in sort_columns]).to_pandas()
        for table in (actual, expected)
    )
    pd.testing.assert_frame_equal(left, right, check_exact=False, rtol=1e-9, atol=1e-8)


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    assert_same_table(actual.toArrow(), pa.table(connection.sql(sql)))
    slow_operators = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    assert not any(operator in get_executed_plan(actual) for operator in slow_operators)


def sql_to_pandas(connection: duckdb.DuckDBPyConnection, sql: str) -> pd.DataFrame:
    return pa.table(connection.sql(sql)).to_pandas()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def create_large_regression_df(spark) -> DataFrame:
    """Create a regression dataset with continuous, discrete, sparse and constant features and a noisy target ``y``."""
    features_df = spark.range(170_000).selectExpr(
        "id",
        "sin(id) a",
        "pmod(hash(id), 7) b",
        "greatest(hash(id, 1) / 1e9 - 1, 0) c",
        "2.5d d",
    )
    return features_df.selectExpr("*", "a * b + 3 * c + hash(id, 2) / 1e9 y")
