"""Validation and ingestion of the export files that branches deliver to a landing folder."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.coercion import DATE_FORMATS
from tallycast.operators.cleaning import DATE_HEADER, clean, cleaning_audit
from tallycast.sources import exports
from tallycast.sources.folders import Folder
from tallycast.sources.tables import read_table
from tallycast.workspace import run_concurrently, materialize, scratch_scope, spread

LOADED_SCHEMA = (
    "file_name string, row_no bigint, invoice_no string, invoice_ts timestamp_ntz, "
    "customer string, amount double"
)


def invoice_files_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file before loading and identify the column that holds the invoice total."""
    files_df = spread(read_table(spark, data_dir, "invoice_files"))
    return exports.check_files(exports.read_pages(files_df))


def invoice_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column types of each CSV file to expose schema drift between exports."""
    files_df = read_table(spark, data_dir, "invoice_files")
    csv_files_df = spread(files_df.filter(~exports.is_workbook(F.col("file_name"))))
    return exports.column_types(exports.read_pages(csv_files_df))


def load_invoices(
    pages_df: DataFrame,
    date_header: str = DATE_HEADER,
    date_layouts: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    cleaned_df = clean(exports.invoice_rows(pages_df, date_header), date_layouts)
    return cleaned_df.select(
        "file_name", "row_no", "invoice_no", "invoice_ts", "customer", "amount"
    )


def run_file_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    date_header: str = DATE_HEADER,
    date_layouts: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Ingest a folder of CSV and workbook exports into the cleaned ``invoices`` table and return it.

    Invalid files do not fail the load; ``rejected_files`` lists them with the rejection reason, and
    ``cleaning_audit`` counts the dropped rows per file. The job is idempotent because reruns
    overwrite the tables.
    """
    folder = Folder.at(spark, output_dir)
    with scratch_scope(spark):
        pages_df = materialize(exports.read_pages(exports.read_files(spark, input_dir)))
        audit_df = cleaning_audit(
            exports.invoice_rows(pages_df, date_header), ["file_name"], date_layouts
        )
        tables = {
            "invoices": load_invoices(pages_df, date_header, date_layouts),
            "rejected_files": exports.rejected_files(pages_df, date_header),
            "cleaning_audit": audit_df,
        }
        return run_concurrently(
            spark, [partial(folder.write_table, *table) for table in tables.items()]
        )[0]
