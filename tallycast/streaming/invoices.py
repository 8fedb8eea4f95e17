"""Streaming jobs that ingest, aggregate and score invoices.

The aggregations have no watermark, because late invoices must always be counted. Their state is one
row per branch and month, or per customer, and does not grow with the number of invoices.
"""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallycast.functions.coercion import DATE_FORMATS
from tallycast.functions.dates import month_end
from tallycast.functions.numeric import money_sum
from tallycast.operators import customers
from tallycast.operators.cleaning import clean
from tallycast.plans.anomalies import AnomalyDetector
from tallycast.plans.export_files import LOADED_SCHEMA, load_invoices
from tallycast.sources import exports
from tallycast.sources.folders import Folder
from tallycast.sources.stored import BatchTable, KeyedTable
from tallycast.sources.tables import INVOICES_SCHEMA
from tallycast.streaming.job import StreamJob, read_parquet_stream
from tallycast.workspace import cached, materialize, spread


class InvoiceJob(StreamJob):
    """Base class for jobs that parse invoice dates using the formats in ``date_layouts``."""

    def __init__(self, table: BatchTable, date_layouts: Sequence[str]):
        super().__init__(table)
        self.date_layouts = date_layouts

    def invoices(self, input_dir: str, **options) -> DataFrame:
        """Return a stream of cleaned invoices from the raw Parquet files in ``input_dir``."""
        return clean(
            read_parquet_stream(
                self.table.spark, input_dir, INVOICES_SCHEMA, **options
            ),
            self.date_layouts,
        )


class FileIngest(InvoiceJob):
    """Appends each export file in a drop folder to ``invoices``, exactly once per file name.

    Spark's file source skips empty and hidden files. These are listed separately on startup and
    after each micro-batch, and stored in ``overlooked_files``.
    """

    def __init__(self, folder: Folder, date_layouts: Sequence[str] = DATE_FORMATS):
        super().__init__(
            BatchTable(folder.spark, folder.path_of("invoices"), LOADED_SCHEMA),
            date_layouts,
        )
        self.rejections = BatchTable(
            folder.spark,
            folder.path_of("rejected_files"),
            "file_name string, status string",
        )
        self.overlooked = BatchTable(
            folder.spark, folder.path_of("overlooked_files"), exports.PAGE_SCHEMA
        )
        self.input_dir = None

    def start(
        self, input_dir: str, interval: str | None = None, **options
    ) -> StreamingQuery:
        self.input_dir = input_dir
        self._store_overlooked()
        return super().start(input_dir, interval, **options)

    def source(self, input_dir: str, **options) -> DataFrame:
        return exports.stream_files(self.table.spark, input_dir, **options)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate because Spark lists a batch's files twice if any file name looks like a glob pattern.
        with cached(
            exports.read_pages(batch_df.dropDuplicates(["file_name"]))
        ) as pages:
            self.rejections.append(exports.rejected_files(pages), batch_id)
            self.table.append(
                load_invoices(pages, date_layouts=self.date_layouts), batch_id
            )
        self._store_overlooked()

    def result(self) -> DataFrame:
        return self.table.read().union(
            load_invoices(self.overlooked.read(), date_layouts=self.date_layouts)
        )

    def rejected_files(self) -> DataFrame:
        """Return the files rejected so far, each with its rejection reason."""
        return self.rejections.read().union(
            exports.rejected_files(self.overlooked.read())
        )

    def _store_overlooked(self) -> None:
        skipped_files = exports.list_files(self.table.spark, self.input_dir).filter(
            exports.is_overlooked()
        )
        new_files = skipped_files.join(self.overlooked.read(), "file_name", "left_anti")
        if not new_files.isEmpty():
            pages = exports.read_pages(
                exports.read_files(self.table.spark, self.input_dir, new_files)
            )
            self.overlooked.append(pages, self.overlooked.next_batch_no())


class MonthlyRevenue(InvoiceJob):
    """Maintains the invoice count and revenue per branch and month in ``monthly_revenue``."""

    output_mode = "update"

    def __init__(self, folder: Folder, date_layouts: Sequence[str] = DATE_FORMATS):
        schema = "branch string, ds date, n_invoices bigint, y double"
        path = folder.path_of("monthly_revenue")
        super().__init__(
            KeyedTable(folder.spark, path, schema, ["branch", "ds"], F.year("ds")),
            date_layouts,
        )

    def source(self, input_dir: str, **options) -> DataFrame:
        invoices = self.invoices(input_dir, **options)
        by_branch_month = invoices.groupBy(
            "branch", month_end(F.col("invoice_ts")).alias("ds")
        )
        return by_branch_month.agg(
            F.count("*").alias("n_invoices"), money_sum(F.col("amount")).alias("y")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)


class CustomerChurn(InvoiceJob):
    """Maintains each customer's latest invoice timestamp, invoice count and total spend in ``customers``.

    Any new invoice can change recency and churn for all customers, so both are computed at read time.
    """

    output_mode = "update"

    def __init__(
        self,
        folder: Folder,
        window_days: int = customers.CHURN_WINDOW_DAYS,
        date_layouts: Sequence[str] = DATE_FORMATS,
    ):
        schema = (
            "customer string, last_ts timestamp_ntz, frequency bigint, monetary double"
        )
        table = KeyedTable(
            folder.spark, folder.path_of("customers"), schema, ["customer"]
        )
        super().__init__(table, date_layouts)
        self.window_days = window_days

    def source(self, input_dir: str, **options) -> DataFrame:
        return customers.aggregate_customer_activity(
            self.invoices(input_dir, **options)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return customers.rfm_with_churn(self.table.read(), self.window_days)


class AnomalyScoring(InvoiceJob):
    """Scores incoming invoices with the folder's saved ``detector`` and appends the results to ``scores``.

    Invoices dated on or after ``history_end`` are outside the training period and are flagged ``is_new``.
    """

    def __init__(
        self,
        folder: Folder,
        history_end: date,
        date_layouts: Sequence[str] = DATE_FORMATS,
    ):
        schema = (
            "row_id bigint, is_new boolean, amount double, ratio double, "
            "anomaly_score double, is_anomaly int"
        )
        super().__init__(
            BatchTable(folder.spark, folder.path_of("scores"), schema), date_layouts
        )
        self.detector_folder = folder / "detector"
        self.is_new = F.col("invoice_ts").cast("date") >= history_end

    def fit(self, raw_invoices: DataFrame) -> bool:
        """Fit the detector on invoices before ``history_end`` and save it. Return False if there are none."""
        history = clean(spread(raw_invoices), self.date_layouts).filter(~self.is_new)
        history = materialize(history.select("row_id", "customer", "amount"))
        if history.isEmpty():
            return False
        detector, _ = AnomalyDetector.fit(history)
        detector.save(self.detector_folder)
        return True

    @cached_property
    def detector(self) -> AnomalyDetector:
        return AnomalyDetector.load(self.detector_folder)

    def source(self, input_dir: str, **options) -> DataFrame:
        invoices = self.invoices(input_dir, **options)
        return invoices.select(
            "row_id", self.is_new.alias("is_new"), "customer", "amount"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(self.detector.score(batch_df), batch_id)
