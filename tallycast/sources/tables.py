"""Schemas and reader for the Parquet source tables."""

from pyspark.sql import DataFrame, SparkSession

# Streaming reads require an explicit schema, so one is declared for each table that is also streamed.
INVOICES_SCHEMA = (
    "row_id bigint, inv_no string, inv_date string, customer_name string, "
    "document_total string, branch string"
)
SHARE_PRICES_SCHEMA = "symbol string, trade_date date, close_price double, volume bigint, fetched_at timestamp_ntz"
MESSAGES_SCHEMA = "message_id bigint, spam_label string, message string"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of part files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
