"""Cleaning, auditing, summarising and splitting the invoice ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.numeric import money_sum
from tallycast.operators import cleaning, profiling, splits
from tallycast.operators.customers import filter_recent_invoices
from tallycast.operators.ordering import with_sequence_id
from tallycast.sources.delimited import read_csv
from tallycast.sources.folders import Folder
from tallycast.sources.tables import read_table
from tallycast.workspace import materialize, spread

INVOICE_COLUMNS = ("row_id", "invoice_no", "invoice_ts", "customer", "amount")
EXPORT_SCHEMA = "row_id bigint, invoice_no string, invoice_ts timestamp_ntz, customer string, amount double"

# Training cutoff: persisted models are fitted on invoices before this date.
HISTORY_END = date(2024, 1, 1)

# A theta sketch keeps the 2**14 smallest hashes: exact up to that cardinality, ~0.8% error above it.
SKETCH_BITS = 14


def clean_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, typed invoice table used as input by every invoice job."""
    cleaned = cleaning.clean(read_table(spark, data_dir, "invoices"))
    return cleaned.select(
        *INVOICE_COLUMNS, "branch", "year", "month", "day", "year_month"
    )


def materialise_invoices(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialise the given columns of the cleaned invoices to avoid reparsing on repeated reads."""
    return materialize(
        cleaning.clean(spread(read_table(spark, data_dir, "invoices"))).select(*columns)
    )


def invoice_cleaning_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count dropped rows and replaced values per branch; write undated rows to ``quarantine`` for repair."""
    raw_invoices = read_table(spark, data_dir, "invoices")
    Folder.at(spark, output_dir).write_table(
        "quarantine", cleaning.filter_undated_rows(raw_invoices)
    )
    return cleaning.cleaning_audit(raw_invoices, ["branch"])


def load_regional_ledgers(
    raw_invoices: DataFrame, output_dir: str | None = None, ledger_col: str = "branch"
) -> DataFrame:
    """Clean invoices, inferring per ledger whether slash-separated dates are day-first or month-first.

    Writes each ledger's date order and its kept and dropped row counts to ``date_orders``.
    """
    date_orders = Folder.at(raw_invoices.sparkSession, output_dir).write_table(
        "date_orders", cleaning.date_orders(raw_invoices, ledger_col)
    )
    invoices = cleaning.clean_by_date_order(raw_invoices, date_orders, ledger_col)
    return invoices.select(
        "row_id", ledger_col, *INVOICE_COLUMNS[1:], "date_order", "n_dropped"
    )


def invoice_sequence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renumber invoices in load order. Undated rows are dropped and leave gaps in the sequence."""
    raw_invoices = read_table(spark, data_dir, "invoices").select("row_id", "inv_date")
    numbered = cleaning.filter_dated_rows(
        with_sequence_id(raw_invoices, ["row_id"], "invoice_no")
    )
    return numbered.select("row_id", "invoice_no", "invoice_ts")


def invoice_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned invoices as CSV, overwriting any previous export, and read them back."""
    folder = Folder.at(spark, output_dir)
    folder.write_csv(
        "invoices", clean_invoices(spark, data_dir).select(*INVOICE_COLUMNS)
    )
    return read_csv(spark, folder.path_of("invoices"), EXPORT_SCHEMA)


def summarise_invoices(invoices: DataFrame) -> DataFrame:
    return invoices.agg(
        F.count("*").alias("n_rows"),
        F.min("invoice_ts").cast("date").alias("date_start"),
        F.max("invoice_ts").cast("date").alias("date_end"),
        F.coalesce(money_sum(F.col("amount")), F.lit(0.0)).alias("total_revenue"),
    )


def invoice_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the row count, date range and revenue, and write them to the JSON report ``summary``."""
    summary = summarise_invoices(clean_invoices(spark, data_dir))
    return Folder.at(spark, output_dir).write_json("summary", summary)


def invoice_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate raw rows per branch, ignoring ``row_id``."""
    raw_invoices = read_table(spark, data_dir, "invoices").drop("row_id")
    return profiling.count_duplicates(raw_invoices, ["branch"])


def invoice_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise amounts per branch with approximate quartiles, for ledgers too large to sort."""
    return profiling.describe_approx(
        clean_invoices(spark, data_dir), "amount", ["branch"]
    )


def invoice_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and invoice numbers per month, per year and overall (``all``).

    Sketches are built once per month and merged for longer periods. A theta sketch depends
    only on the set of values, so duplicates and row order do not affect the estimates.
    """
    columns_by_alias = {"n_customers": "customer", "n_invoice_numbers": "invoice_no"}
    sketches = [
        F.theta_sketch_agg(name, SKETCH_BITS).alias(name)
        for name in columns_by_alias.values()
    ]
    by_month = clean_invoices(spark, data_dir).groupBy("year", "year_month")
    by_month = by_month.agg(F.count("*").alias("n_rows"), *sketches)

    periods = F.explode(
        F.array("year_month", F.col("year").cast("string"), F.lit("all"))
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(alias)
        for alias, name in columns_by_alias.items()
    ]
    by_period = by_month.withColumn("period", periods).groupBy("period")
    return by_period.agg(F.sum("n_rows").alias("n_rows"), *estimates)


def recent_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices from the last 90 days of the ledger."""
    return filter_recent_invoices(clean_invoices(spark, data_dir)).select(
        *INVOICE_COLUMNS
    )


def invoice_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign exactly 20% of the invoices to the test set."""
    return splits.train_test_split(
        clean_invoices(spark, data_dir).select("row_id"), "row_id"
    )


def invoice_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign about 20% of the invoices to the test set; assignments stay fixed as the ledger grows."""
    return splits.stable_split(
        clean_invoices(spark, data_dir).select("row_id"), "row_id"
    )
