"""Streaming job that applies new prices and corrections to each symbol's forecast input window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.operators.ordering import tail
from tallycast.plans.prices import (
    SYMBOL,
    WINDOW_LENGTH,
    get_latest_closes,
    filter_valid_downloads,
)
from tallycast.sources.folders import Folder
from tallycast.sources.stored import KeyedTable
from tallycast.sources.tables import SHARE_PRICES_SCHEMA
from tallycast.streaming.job import StreamJob, read_parquet_stream

WINDOW_SCHEMA = (
    "symbol string, "
    "days array<struct<trade_date: date, close_price: double, fetched_at: timestamp_ntz>>"
)


class PriceWindows(StreamJob):
    """Maintains one row per symbol in ``price_windows`` with its latest ``length`` trading days.

    No other state is needed: a day evicted from the window can never re-enter it, and the fetch
    timestamps determine whether a correction overwrites a day that is still in the window.
    """

    def __init__(self, folder: Folder, length: int = WINDOW_LENGTH):
        path = folder.path_of("price_windows")
        super().__init__(KeyedTable(folder.spark, path, WINDOW_SCHEMA, SYMBOL))
        self.length = length

    def source(self, input_dir: str, **options) -> DataFrame:
        downloads = read_parquet_stream(
            self.table.spark, input_dir, SHARE_PRICES_SCHEMA, **options
        )
        return filter_valid_downloads(downloads)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        days = F.sort_array(
            F.collect_list(F.struct("trade_date", "close_price", "fetched_at"))
        )
        existing_windows = self.table.read_keys(batch_df.select(*SYMBOL).distinct())
        merged = get_latest_closes(
            batch_df.unionByName(existing_windows.select(*SYMBOL, F.inline("days")))
        )
        windows = tail(merged, SYMBOL, "trade_date", self.length).groupBy(*SYMBOL)
        self.table.upsert(windows.agg(days.alias("days")), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().select(
            *SYMBOL,
            F.array_min("days.trade_date").alias("first_date"),
            F.array_max("days.trade_date").alias("last_date"),
            F.col("days.close_price").alias("closes"),
            (F.size("days") == self.length).alias("is_ready"),
        )
