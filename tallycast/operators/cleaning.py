"""Clean exported invoice rows into the typed invoice table used by every invoice job."""

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.coercion import DATE_FORMATS, parse_number, parse_timestamp
from tallycast.functions.dates import calendar_parts
from tallycast.functions.text import empty_to_null, trim
from tallycast.operators.columns import (
    default_column,
    quoted_col,
    select_by_header,
    require_columns,
    resolve_column,
    strip_headers,
    trim_strings,
)
from tallycast.operators.lookup import Lookup
from tallycast.operators.ordering import with_sequence_id

# Ledger export headers, and the keywords used to match a renamed total column.
NUMBER_HEADER = "INV No"
DATE_HEADER = "Date"
CUSTOMER_HEADER = "Customer Name"
TOTAL_HEADER = "Document Total"
TOTAL_KEYWORDS = ("document", "total")

# The corresponding column names in the raw invoice table.
RAW_COLUMNS = ("inv_no", "inv_date", "customer_name", "document_total")

UNKNOWN_CUSTOMER = "UNKNOWN"

# Accepted date formats for each date order. Ties resolve to the first order listed.
_YEAR_FIRST = tuple(
    date_format for date_format in DATE_FORMATS if date_format.startswith("yyyy")
)
DATE_ORDERS = {
    "month_first": (*_YEAR_FIRST, "MM/dd/yyyy", "MM/dd/yyyy HH:mm:ss"),
    "day_first": (*_YEAR_FIRST, "dd/MM/yyyy", "dd/MM/yyyy HH:mm:ss"),
}


def standardise_export(
    export_df: DataFrame, date_header: str = DATE_HEADER
) -> DataFrame:
    """Convert a DataFrame with export headers and a ``row_id`` to the raw invoice schema.

    Only the date and total headers are required. Missing invoice numbers are generated before any
    rows are dropped, so each can be traced back to its row in the export.
    """
    export_df = require_columns(strip_headers(export_df), ["row_id", date_header])
    total_header = resolve_column(export_df, TOTAL_HEADER, TOTAL_KEYWORDS)
    headers = dict(
        zip(RAW_COLUMNS, (NUMBER_HEADER, date_header, CUSTOMER_HEADER, total_header))
    )
    raw_df = select_by_header(export_df, {"row_id": "row_id"} | headers)
    raw_df = raw_df.withColumn("row_id", F.col("row_id").cast("bigint"))
    raw_df = default_column(raw_df, "customer_name", UNKNOWN_CUSTOMER)
    raw_df = with_sequence_id(raw_df, ["row_id"], "inv_no")
    return raw_df.select(
        "row_id", *(F.col(name).cast("string") for name in RAW_COLUMNS)
    )


def clean(raw_df: DataFrame, date_layouts: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Trim and parse raw invoice rows, batch or streaming, and drop those without a valid date.

    Unparseable totals become 0 and blank customers 'UNKNOWN'. Duplicates and negative amounts are kept,
    and extra columns are passed through.
    """
    extra_columns = [
        quoted_col(name) for name in raw_df.columns if name not in RAW_COLUMNS
    ]
    return (
        filter_dated_rows(_fill_null_strings(raw_df), date_layouts)
        .select(
            *extra_columns,
            empty_to_null(F.col("inv_no")).alias("invoice_no"),
            "invoice_ts",
            _customer_or_unknown(F.col("customer_name")).alias("customer"),
            F.coalesce(parse_number(F.col("document_total")), F.lit(0.0)).alias(
                "amount"
            ),
        )
        .withColumns(calendar_parts(F.col("invoice_ts")))
    )


def filter_dated_rows(
    raw_df: DataFrame, date_layouts: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return the rows that ``clean`` keeps, with strings trimmed and the date parsed as ``invoice_ts``."""
    return trim_strings(
        _with_timestamp(raw_df, date_layouts).dropna(subset="invoice_ts")
    )


def filter_undated_rows(
    raw_df: DataFrame, date_layouts: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return the rows that ``clean`` drops, with their original values."""
    return (
        _with_timestamp(raw_df, date_layouts)
        .filter("invoice_ts IS NULL")
        .drop("invoice_ts")
    )


def cleaning_audit(
    raw_df: DataFrame, keys: Sequence[str], date_layouts: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Count, per group, the rows that ``clean`` drops and the values it replaces in the remaining rows."""
    parsed_df = trim_strings(_with_timestamp(_fill_null_strings(raw_df), date_layouts))
    parsed_df = parsed_df.withColumn("amount", parse_number(F.col("document_total")))
    has_valid_date = F.col("invoice_ts").isNotNull()
    return parsed_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~has_valid_date).alias("n_undated"),
        F.count_if(has_valid_date).alias("n_kept"),
        F.count_if(has_valid_date & F.col("amount").isNull()).alias("n_zeroed"),
        F.count_if(has_valid_date & (F.col("amount") < 0)).alias("n_negative"),
        F.count_if(
            has_valid_date & empty_to_null(F.col("customer_name")).isNull()
        ).alias("n_no_customer"),
        F.count_if(has_valid_date & empty_to_null(F.col("inv_no")).isNull()).alias(
            "n_no_number"
        ),
    )


def date_orders(raw_df: DataFrame, ledger_col: str) -> DataFrame:
    """Infer the ``date_order`` that parses the most rows per trimmed ledger name, with ``n_kept`` and ``n_dropped``."""
    dates_df = raw_df.select(
        _normalise_ledger_name(ledger_col),
        trim(F.coalesce("inv_date", F.lit(""))).alias("date"),
    )
    parsed_counts = F.array(
        *(
            F.count(parse_timestamp(F.col("date"), formats))
            for formats in DATE_ORDERS.values()
        )
    )
    counts_df = dates_df.groupBy(ledger_col).agg(
        parsed_counts.alias("kept"), F.count("*").alias("n_rows")
    )
    n_kept = F.array_max("kept")
    order = F.element_at(
        F.lit(list(DATE_ORDERS)), F.array_position("kept", n_kept).cast("int")
    )
    n_dropped = F.col("n_rows") - n_kept
    return counts_df.select(
        ledger_col,
        order.alias("date_order"),
        n_kept.alias("n_kept"),
        n_dropped.alias("n_dropped"),
    )


def clean_by_date_order(
    raw_df: DataFrame, date_orders_df: DataFrame, ledger_col: str
) -> DataFrame:
    """Add the columns of the stored ``date_orders`` result and ``clean`` each ledger using its date order."""
    df = Lookup(date_orders_df, [ledger_col]).attach(
        raw_df.withColumn(ledger_col, _normalise_ledger_name(ledger_col))
    )
    cleaned_dfs = (
        clean(df.filter(F.col("date_order") == order), formats)
        for order, formats in DATE_ORDERS.items()
    )
    return reduce(DataFrame.union, cleaned_dfs)


def _normalise_ledger_name(ledger_col: str) -> Column:
    return trim(F.coalesce(ledger_col, F.lit(""))).alias(ledger_col)


def _with_timestamp(raw_df: DataFrame, date_layouts: Sequence[str]) -> DataFrame:
    trimmed, parsed = _build_date_expressions(tuple(date_layouts))
    return (
        raw_df.withColumn("_date", trimmed)
        .withColumn("invoice_ts", parsed)
        .drop("_date")
    )


@cache
def _build_date_expressions(date_layouts: tuple[str, ...]) -> tuple[Column, Column]:
    """Build the date trimming and parsing expressions. Cached because this takes about a thousand JVM calls."""
    # Predicate pushdown would inline a plain expression into any later filter and parse every date twice.
    # Spark does not push the filter below a generator such as explode.
    parsed_once = F.explode(F.array(parse_timestamp(F.col("_date"), date_layouts)))
    return trim(F.coalesce("inv_date", F.lit(""))), parsed_once


def _fill_null_strings(raw_df: DataFrame) -> DataFrame:
    """Replace nulls with empty strings. They are equivalent here, and non-nullable columns halve the generated code."""
    return require_columns(raw_df, RAW_COLUMNS).fillna("", RAW_COLUMNS)


def _customer_or_unknown(name: Column) -> Column:
    return F.coalesce(empty_to_null(name), F.lit(UNKNOWN_CUSTOMER))
