from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from tallycast.operators import series
from tallycast.plans import prices, prices_sql
from tallycast.sources.tables import read_table
from tallycast.workspace import create_small_df
from tests.support import (
    to_sorted_pandas,
    get_executed_plan,
    sql_to_pandas,
    collect_sorted_rows,
)

DOWNLOAD_SCHEMA = (
    "symbol string, trade_date date, close_price double, fetched_at timestamp_ntz"
)

VALIDATION_DAYS_SQL = f"""
SELECT *, lag(close_price) OVER days AS previous_close
FROM ({prices_sql.PRICE_MINMAX_SCALE}) JOIN ({prices_sql.PRICE_TIME_SPLIT}) USING (symbol, trade_date)
WHERE is_valid WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY row_number() OVER days > 30 ORDER BY symbol, trade_date"""


@pytest.fixture(scope="module")
def validation(spark, data_dir):
    return to_sorted_pandas(
        prices.price_forest_validation(spark, data_dir), "symbol", "trade_date"
    )


def test_forest_outperforms_previous_close_baseline(validation, duck):
    expected = sql_to_pandas(duck, VALIDATION_DAYS_SQL)
    assert validation[["symbol", "trade_date"]].equals(
        expected[["symbol", "trade_date"]]
    )
    assert validation.actual.equals(expected.close_price)
    assert validation.previous_close.equals(expected.previous_close)
    assert validation.predicted.between(expected.min_close, expected.max_close).all()

    def compute_scaled_mse(predictions) -> float:
        return np.square(
            (predictions - expected.close_price)
            / (expected.max_close - expected.min_close)
        ).mean()

    assert compute_scaled_mse(validation.predicted) < compute_scaled_mse(
        validation.previous_close
    )


def test_forecasts_ten_days_for_symbols_with_at_least_thirty_closes(
    spark, data_dir, duck, validation, folder
):
    result = to_sorted_pandas(
        prices.price_forecast_run(spark, data_dir, folder.path), "symbol", "step"
    )
    history = (
        sql_to_pandas(duck, prices_sql.PRICE_MINMAX_SCALE)
        .sort_values("trade_date")
        .groupby("symbol")
    )
    latest = history.last()[history.size() >= 30]
    assert result.symbol.tolist() == latest.index.repeat(10).tolist()

    result = result.join(latest, on="symbol")
    squared_errors = np.square(validation.actual - validation.predicted).groupby(
        validation.symbol
    )
    assert result.forecast_date.equals(
        result.trade_date + result.step.map(timedelta).astype(object)
    )
    assert result.last_close.equals(result.close_price)
    assert result.yhat.between(result.min_close, result.max_close).all()
    np.testing.assert_allclose(
        result.n_valid, result.symbol.map(squared_errors.size()).fillna(0)
    )
    np.testing.assert_allclose(
        result.validation_mse, result.symbol.map(squared_errors.mean())
    )
    scaled_changes = (result.yhat - result.last_close).abs() / (
        result.max_close - result.min_close
    )
    assert scaled_changes[result.step == 1].mean() < 0.05
    assert (
        spark.read.json(folder.path_of("history_size")).first().n_symbols
        == history.ngroups
    )


def test_forecast_falls_back_to_last_close_without_training_data(spark):
    rows = [
        ("NEW", date(2024, 1, day), float(day), datetime(2024, 2, 1))
        for day in range(1, 31)
    ]
    forecast_df = prices.run_price_forecast(
        create_small_df(spark, rows, DOWNLOAD_SCHEMA)
    )
    assert to_sorted_pandas(forecast_df).yhat.tolist() == [30.0] * 10


def test_price_history_filters_by_symbol_and_date_and_prunes_columns(spark, odd_dir):
    history_df = prices.price_history(
        spark, odd_dir, ["FLAT"], date(2022, 4, 1), date(2022, 4, 3)
    )
    assert collect_sorted_rows(history_df) == [
        ("FLAT", date(2022, 4, 1), 0.1),
        ("FLAT", date(2022, 4, 2), 0.1),
    ]
    assert "volume" not in get_executed_plan(history_df)


def test_forecast_raises_on_empty_history_or_missing_close_column(spark, odd_dir):
    downloads_df = read_table(spark, odd_dir, "share_prices")
    with pytest.raises(ValueError, match="no closing prices"):
        prices.run_price_forecast(downloads_df, symbols=["NONE"])
    with pytest.raises(ValueError, match="close_price"):
        prices.run_price_forecast(downloads_df.drop("close_price"))


def test_upsert_is_order_independent_and_idempotent_and_writes_only_changes(
    spark, tmp_path
):
    table = prices.get_price_table(spark, tmp_path / "prices")
    trade_date = date(2024, 1, 2)
    early_ts = datetime(2024, 1, 2)
    late_ts = datetime(2024, 5, 1)
    for close, fetched_at in [
        (11.0, late_ts),
        (12.0, early_ts),
        (None, datetime(2025, 1, 1)),
        (11.0, late_ts),
    ]:
        prices.upsert_download(
            table,
            create_small_df(
                spark, [("A", trade_date, close, fetched_at)], DOWNLOAD_SCHEMA
            ),
        )
    assert collect_sorted_rows(table.read()) == [
        ("A", trade_date, 11.0, late_ts, early_ts)
    ]
    assert spark.read.parquet(table.path).count() == 2


def test_lag_windows_skip_gaps_without_collect_list(spark):
    df = create_small_df(
        spark, enumerate([1.0, 2.0, None, 4.0, 5.0, 6.0, 7.0]), "day int, value double"
    )
    windows_df = series.lag_windows(
        df.withColumn("symbol", F.lit("A")), "value", ["symbol"], "day", 2
    )
    assert collect_sorted_rows(windows_df.drop("symbol")) == [
        (2, None, [1, 2]),
        (5, 6, [4, 5]),
        (6, 7, [5, 6]),
    ]
    assert "collect_list" not in get_executed_plan(windows_df)
