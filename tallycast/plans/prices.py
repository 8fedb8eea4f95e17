"""Share prices: deduplicated daily closes, lag windows and ten-day forecasts."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallycast.functions.numeric import is_finite
from tallycast.models.forest import Forest
from tallycast.models.linear import fit_line
from tallycast.models.training import THRESHOLD_BINS
from tallycast.models.trees import TreeLimits
from tallycast.operators import metrics, series
from tallycast.operators.columns import require_columns, require_rows
from tallycast.operators.forecasting import forecast_recursive
from tallycast.operators.ordering import tail
from tallycast.sources.folders import Folder
from tallycast.sources.stored import KeyedTable
from tallycast.sources.tables import read_table
from tallycast.workspace import materialize, get_compute_partition_count

log = logging.getLogger(__name__)

SYMBOL = ("symbol",)
DAY_KEY = ("symbol", "trade_date")

# Date range to analyse; END is exclusive.
START, END = date(2022, 4, 1), date(2025, 1, 1)

# Lag window length, forecast horizon, recent closes reported with a forecast, and forest size.
WINDOW_LENGTH = 30
HORIZON_DAYS = 10
CONTEXT_CLOSES = 100
FOREST_TREES, FOREST_DEPTH = 100, 8

FIRST_LOAD_BEFORE = date(2024, 1, 1)
STORED_SCHEMA = (
    "symbol string, trade_date date, close_price double, fetched_at timestamp_ntz, "
    "first_fetched_at timestamp_ntz"
)


def filter_valid_downloads(
    downloads: DataFrame,
    symbols: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return downloaded rows with a finite close, optionally filtered by symbol and date range."""
    require_columns(downloads, [*DAY_KEY, "close_price", "fetched_at"])
    filtered = downloads.filter(is_finite("close_price"))
    if symbols is not None:
        filtered = filtered.filter(F.col("symbol").isin(list(symbols)))
    if start is not None:
        filtered = filtered.filter(F.col("trade_date") >= start)
    if end is not None:
        filtered = filtered.filter(F.col("trade_date") < end)
    return filtered.select(*DAY_KEY, "close_price", "fetched_at")


def get_latest_closes(downloads: DataFrame) -> DataFrame:
    """Return the most recently fetched close and the first fetch time per symbol and day.

    Ties are broken by the highest close. Row order and duplicates do not affect the result.
    """
    daily_closes = downloads.groupBy(*DAY_KEY).agg(
        F.max(F.struct("fetched_at", "close_price")).alias("latest"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    return daily_closes.select(
        *DAY_KEY, "latest.close_price", "latest.fetched_at", "first_fetched_at"
    )


def load_history(
    downloads: DataFrame,
    symbols: Sequence[str] | None = None,
    start: date | None = START,
    end: date | None = END,
) -> DataFrame:
    """Return one close per symbol and trading day. Raises an error if no valid rows match."""
    valid_downloads = filter_valid_downloads(downloads, symbols, start, end)
    require_rows(
        valid_downloads,
        f"closing prices for {symbols or 'any symbol'} from {start} to {end}",
    )
    return get_latest_closes(valid_downloads).select(*DAY_KEY, "close_price")


def get_price_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for price upserts, partitioned by trade year and month."""
    return KeyedTable(
        spark,
        path,
        STORED_SCHEMA,
        DAY_KEY,
        100 * F.year("trade_date") + F.month("trade_date"),
    )


def upsert_download(table: KeyedTable, download: DataFrame) -> None:
    """Upsert a download into the price table, inserting new days and updating changed ones."""

    def pack_version(closes: DataFrame, alias: str) -> DataFrame:
        latest = F.struct("fetched_at", "close_price").alias("latest")
        return closes.select(
            *DAY_KEY, F.struct(latest, "first_fetched_at").alias(alias)
        )

    incoming = get_latest_closes(filter_valid_downloads(download))
    existing = table.read_keys(incoming.select(*DAY_KEY))
    joined = pack_version(incoming, "new").join(
        pack_version(existing, "old"), list(DAY_KEY), "left"
    )
    merged = F.struct(
        F.greatest("new.latest", "old.latest").alias("latest"),
        F.least("new.first_fetched_at", "old.first_fetched_at").alias(
            "first_fetched_at"
        ),
    )
    changed = joined.withColumn("merged", merged).filter(~F.equal_null("merged", "old"))
    changed = changed.select(*DAY_KEY, "merged.latest.*", "merged.first_fetched_at")
    table.upsert(changed, table.next_batch_no())


def run_price_forecast(
    downloads: DataFrame,
    output_dir: str | None = None,
    symbols: Sequence[str] | None = None,
    start: date | None = START,
    end: date | None = END,
    forest_depth: int = FOREST_DEPTH,
    n_bins: int = THRESHOLD_BINS,
) -> DataFrame:
    """Forecast ten calendar days and report validation MSE for each symbol with at least 30 closes.

    A single forest is trained on the scaled lag windows of all symbols. Writes ``history_size``,
    ``recent_closes``, ``validation`` and ``forecast``, and returns the forecast.
    """
    folder = Folder.at(downloads.sparkSession, output_dir)
    closes = _scale_and_split(load_history(downloads, symbols, start, end))
    history_size = closes.agg(
        F.count("*").alias("n_closes"),
        F.count_if(F.col("row_no") == 1).alias("n_symbols"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    log.info(
        "Loaded prices: %s",
        folder.write_json("history_size", history_size).first().asDict(),
    )
    recent_closes = tail(closes, SYMBOL, "trade_date", CONTEXT_CLOSES)
    folder.write_table("recent_closes", recent_closes.select(*DAY_KEY, "close_price"))

    predict, validation = _fit_and_validate(closes, forest_depth, n_bins)
    validation_metrics = (
        folder.write_table("validation", validation)
        .groupBy(*SYMBOL)
        .agg(F.count("*").alias("n_valid"), metrics.mse().alias("validation_mse"))
    )
    latest_windows = (
        tail(closes, SYMBOL, "trade_date", WINDOW_LENGTH)
        .groupBy(*SYMBOL, "low", "high")
        .agg(
            series.collect_ordered_values("scaled", "trade_date").alias("lags"),
            F.max("trade_date").alias("last_date"),
            F.max_by("close_price", "trade_date").alias("last_close"),
        )
        .filter(F.size("lags") == WINDOW_LENGTH)
        .join(validation_metrics, list(SYMBOL), "left")
    )
    forecast = forecast_recursive(latest_windows, predict, HORIZON_DAYS).select(
        *SYMBOL,
        "step",
        F.date_add("last_date", "step").alias("forecast_date"),
        "last_close",
        series.inverse_minmax_scale(F.col("predicted")).alias("yhat"),
        F.coalesce("n_valid", F.lit(0)).alias("n_valid"),
        "validation_mse",
    )
    return folder.write_table("forecast", forecast)


def _scale_and_split(history: DataFrame) -> DataFrame:
    """Min-max scale each symbol over its full history, including validation days, then split by time."""
    by_symbol = history.repartition(
        get_compute_partition_count(history.sparkSession), *SYMBOL
    )
    scaled = series.minmax_scale(by_symbol, "close_price", SYMBOL)
    return materialize(series.time_split(scaled, SYMBOL, "trade_date", WINDOW_LENGTH))


def _fit_and_validate(
    closes: DataFrame, depth: int = FOREST_DEPTH, n_bins: int = THRESHOLD_BINS
):
    """Fit the forest and return a prediction function and the validation predictions.

    The function adds a ``predicted`` column to a DataFrame of scaled ``lags``.
    """

    def build_lag_windows(df: DataFrame) -> DataFrame:
        return series.lag_windows(df, "scaled", SYMBOL, "trade_date", WINDOW_LENGTH)

    # Each split covers consecutive trading days, so its lag windows can be built from its own rows.
    previous_close = F.lag("close_price").over(
        Window.partitionBy(*SYMBOL).orderBy("trade_date")
    )
    validation_windows = build_lag_windows(
        closes.filter("is_valid").withColumn("previous_close", previous_close)
    )
    # Reverse the lags: training rows are sorted by their first feature, and the latest close matters most.
    train_windows = build_lag_windows(closes.filter("is_train"))
    lags = F.reverse("lags")
    forest = None
    if train_windows.isEmpty():
        log.warning(
            "No share has enough closes to train on; forecasting the last close instead."
        )
    else:
        forest = Forest.fit(
            train_windows,
            DAY_KEY,
            lags,
            "scaled",
            FOREST_TREES,
            depth,
            TreeLimits(n_bins),
        )

    def predict(df: DataFrame) -> DataFrame:
        if forest is None:
            return df.withColumn("predicted", F.get(lags, 0))
        return forest.predict(df, lags)

    validation = predict(validation_windows).select(
        *DAY_KEY,
        F.col("close_price").alias("actual"),
        "previous_close",
        series.inverse_minmax_scale(F.col("predicted")).alias("predicted"),
    )
    return predict, validation


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    downloads = filter_valid_downloads(
        read_table(spark, data_dir, "share_prices"), start=START, end=END
    )
    return get_latest_closes(downloads).select(*DAY_KEY, "close_price")


def price_history(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] | None = None,
    start: date | None = START,
    end: date | None = END,
) -> DataFrame:
    """Return one close per symbol and trading day, applying corrections and ignoring missing values."""
    return load_history(
        read_table(spark, data_dir, "share_prices"), symbols, start, end
    )


def price_history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ``prices`` table from an initial load and one upsert per quarter of downloads.

    Upserts are idempotent, so an interrupted job can safely be rerun.
    """
    downloads = filter_valid_downloads(read_table(spark, data_dir, "share_prices"))
    table = get_price_table(spark, Folder.at(spark, output_dir).path_of("prices"))
    fetch_date = F.col("fetched_at").cast("date")
    upsert_download(table, downloads.filter(fetch_date < FIRST_LOAD_BEFORE))

    incremental_downloads = downloads.filter(fetch_date >= FIRST_LOAD_BEFORE)
    for (quarter,) in sorted(
        incremental_downloads.select(F.trunc(fetch_date, "quarter"))
        .distinct()
        .collect()
    ):
        in_quarter = (fetch_date >= quarter) & (
            fetch_date < F.add_months(F.lit(quarter), 3)
        )
        upsert_download(table, incremental_downloads.filter(in_quarter))
    return table.read()


def price_last_hundred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 closes per symbol, used as context for a forecast."""
    return tail(_read_history(spark, data_dir), SYMBOL, "trade_date", CONTEXT_CLOSES)


def price_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each symbol's closes to [0, 1] and add the inverse transform as ``restored``."""
    scaled = series.minmax_scale(_read_history(spark, data_dir), "close_price", SYMBOL)
    restored = scaled.withColumn(
        "restored", series.inverse_minmax_scale(F.col("scaled"))
    )
    return restored.withColumnsRenamed({"low": "min_close", "high": "max_close"})


def price_lag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training examples per symbol: 30 lagged closes, with the next close as the target."""
    history = _read_history(spark, data_dir)
    windows = series.lag_windows(
        history, "close_price", SYMBOL, "trade_date", WINDOW_LENGTH
    )
    return windows.select(*DAY_KEY, "lags", F.col("close_price").alias("target"))


def price_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's trading days chronologically into training and validation sets."""
    trading_days = _read_history(spark, data_dir).select(*DAY_KEY)
    return series.time_split(trading_days, SYMBOL, "trade_date", WINDOW_LENGTH)


def price_forest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's prediction for each validation day, with the actual and previous close."""
    _, validation = _fit_and_validate(_scale_and_split(_read_history(spark, data_dir)))
    return validation


def price_forecast_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast ten days per symbol with the lag-window forest and report its validation MSE."""
    return run_price_forecast(read_table(spark, data_dir, "share_prices"), output_dir)


def price_linear_recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a ten-day AR(1) baseline per symbol by regressing each close on the previous one."""
    previous_close = F.lag("close_price").over(
        Window.partitionBy(*SYMBOL).orderBy("trade_date")
    )
    lag_pairs = (
        _read_history(spark, data_dir).withColumn("previous", previous_close).dropna()
    )
    regressions = lag_pairs.groupBy(*SYMBOL).agg(
        *fit_line("previous", "close_price"),
        F.count("*").alias("n_pairs"),
        F.max("trade_date").alias("last_date"),
        F.array(F.max_by("close_price", "trade_date")).alias("lags"),
    )

    def predict(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "predicted", F.col("intercept") + F.col("slope") * F.get("lags", 0)
        )

    return forecast_recursive(
        regressions.filter(F.col("n_pairs") >= 2), predict, HORIZON_DAYS
    ).select(
        *SYMBOL,
        "step",
        F.date_add("last_date", "step").alias("forecast_date"),
        F.col("predicted").alias("yhat"),
        "slope",
        "intercept",
    )
