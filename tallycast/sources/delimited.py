"""CSV and TSV I/O with spreadsheet-style quoting.

By default, Spark escapes quotes with a backslash and trims values on write, and its reader either splits
records at every line break or reads each file in a single task. These helpers preserve any text on a
round trip and read files in parallel with the same parsing rules regardless of size.
"""

import csv
import re

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from tallycast.operators.columns import quoted_col, require_columns
from tallycast.operators.ordering import with_row_index
from tallycast.sources.records import read_records

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# With a Unicode noncharacter as the null marker, an unquoted empty field is null and a quoted one is ''.
_SENTINEL_CHAR = "\ufffe"

# Candidate types for schema inference, narrowest first.
_INFERRED_TYPES = ("int", "bigint", "double", "boolean", "timestamp_ntz")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    infer_types: bool = True,
    row_id: str | None = None,
) -> DataFrame:
    """Read CSV files with a header. Without a ``schema``, types are inferred from all rows or left as strings.

    Raises ValueError if headers differ between files. If ``row_id`` names a missing column, it is added
    as a zero-based index ordered by file name and row position.
    """
    records = read_records(spark, path, ",")
    headers_df = records.filter("is_first")
    headers = {
        tuple(next(csv.reader([text])))
        for (text,) in headers_df.select("text").distinct().take(100)
    }
    if len(headers) != 1:
        raise ValueError(
            f"The files at {path} must share one header, but have {sorted(headers)}."
        )
    names = [name or f"_c{index}" for index, name in enumerate(*headers)]
    raw_schema = ", ".join(f"_{index} string" for index in range(len(names)))

    df = records.filter(~F.col("is_first")).withColumn(
        "cells", F.from_csv("text", schema or raw_schema, _CSV_OPTIONS)
    )
    names = StructType.fromDDL(schema).names if schema else names
    columns = [F.col("cells")[field] for field in df.schema["cells"].dataType.names]
    if infer_types and not schema:
        data_types = df.agg(*map(_infer_narrowest_type, columns)).first()
        columns = [
            column.cast(data_type)
            for column, data_type in zip(columns, data_types, strict=True)
        ]
    if row_id and row_id not in names:
        columns, names = [*columns, F.col("record_no") - F.col("file_no") - 1], [
            *names,
            row_id,
        ]
    return df.select(columns).toDF(*names)


def read_csv_columns(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema``, matching headers regardless of order, case and separators.

    ``YearsAtCompany`` matches ``years_at_company``, and ``34.0`` is a valid integer. Blank fields are
    null; any other value that cannot be cast to its column's type raises ValueError.
    """

    def normalize_name(name: str) -> str:
        return re.sub(r"[\W_]", "", name).lower()

    target_schema = StructType.fromDDL(schema)
    canonical_names = {normalize_name(name): name for name in target_schema.names}
    raw_df = read_csv(spark, path, infer_types=False)
    raw_df = raw_df.toDF(
        *(
            canonical_names.get(normalize_name(header), header)
            for header in raw_df.columns
        )
    )
    casts = {
        field.name: _try_cast(quoted_col(field.name), field.dataType)
        for field in target_schema
    }

    cast_checks = [
        F.min(F.when(col.isNull() & (F.trim(name) != ""), quoted_col(name)))
        for name, col in casts.items()
    ]
    examples = zip(
        casts, require_columns(raw_df, casts).agg(*cast_checks).first(), strict=True
    )
    if invalid_values := {name: text for name, text in examples if text is not None}:
        raise ValueError(
            f"Some cells in {path} do not fit their column's type, such as {invalid_values}."
        )
    return raw_df.select(*(col.alias(name) for name, col in casts.items()))


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: str,
    quoted: bool = True,
    row_id: str | None = None,
) -> DataFrame:
    """Read headerless TSV files with the given ``schema``.

    With ``quoted=False``, quotes are literal characters and every line is a row, as in raw message dumps.
    See ``read_csv`` for ``row_id``.
    """
    options = (
        _CSV_OPTIONS
        | {"sep": "\t", "nullValue": _SENTINEL_CHAR}
        | ({} if quoted else {"quote": ""})
    )
    records = read_records(spark, path, "\t", quoted).withColumn(
        "cells", F.from_csv("text", schema, options)
    )
    needs_row_id = row_id and row_id not in StructType.fromDDL(schema).names
    return records.select(
        "cells.*", *([F.col("record_no").alias(row_id)] if needs_row_id else [])
    )


def with_row_id(scan_df: DataFrame, name: str) -> DataFrame:
    """Add a row ID to a Parquet scan, ordered by file path and row index, unless the column exists."""
    if name in scan_df.columns:
        return scan_df
    sort_cols = {
        "_file": F.col("_metadata.file_path"),
        "_row": F.col("_metadata.row_index"),
    }
    return with_row_index(scan_df.withColumns(sort_cols), list(sort_cols), name).drop(
        *sort_cols
    )


def csv_writer(df: DataFrame, **options) -> DataFrameWriter:
    """Return a writer for UTF-8 CSV part files with headers, compatible with ``read_csv``."""
    defaults = {"header": True, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    return df.write.format("csv").options(**(_CSV_OPTIONS | defaults | options))


def _try_cast(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        text = F.regexp_replace(text, r"(?<=[0-9])\.0*\s*\z", "")
    return text if isinstance(data_type, StringType) else text.try_cast(data_type)


def _infer_narrowest_type(text: Column) -> Column:
    def can_cast(data_type: str) -> Column:
        return (
            F.lower(text).isin("true", "false")
            if data_type == "boolean"
            else text.try_cast(data_type).isNotNull()
        )

    candidates = (
        F.when(F.every(F.when(text.isNotNull(), can_cast(dtype))), dtype)
        for dtype in _INFERRED_TYPES
    )
    return F.coalesce(*candidates, F.lit("string"))
