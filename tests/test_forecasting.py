from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallycast.operators import series
from tallycast.workspace import create_small_df
from tests.support import collect_sorted_rows

MONTH_ENDS = pd.date_range("2015-01-31", periods=120, freq="ME").date
TREND_AND_SEASON = 500 + 4 * np.arange(72) + 60 * np.sin(np.arange(72) * np.pi / 6)


def create_monthly_df(spark, **values_by_name):
    rows = [
        (name, ds, float(y))
        for name, values in values_by_name.items()
        for ds, y in zip(MONTH_ENDS, values)
    ]
    return create_small_df(spark, rows, "name string, ds date, y double")


def run_reference_sarima(
    values: np.ndarray, ar, ma, sar, sma
) -> tuple[float, list[float]]:
    """Compute the sum of squared errors and a 12-month forecast from the SARIMA lag polynomials."""
    seasonal_padding = np.zeros(11)
    ar_poly = np.convolve([1, -ar], [1, *seasonal_padding, -sar])
    ma_poly = np.convolve([1, ma], [1, *seasonal_padding, sma])
    levels = list(values)
    diffs = [0.0] * 13
    errors = [0.0] * 13
    for month in range(13, len(values) + 12):
        predicted_diff = ma_poly[:0:-1] @ errors[-13:] - ar_poly[:0:-1] @ diffs[-13:]
        baseline = levels[month - 1] + levels[month - 12] - levels[month - 13]
        if month == len(levels):
            levels.append(baseline + predicted_diff)
        diffs.append(levels[month] - baseline)
        errors.append(diffs[-1] - predicted_diff if month < len(values) else 0.0)
    return np.square(errors).sum(), levels[-12:]


@pytest.mark.parametrize(
    ("period", "rule"),
    [("day", "D"), ("week", "W"), ("month", "ME"), ("quarter", "QE"), ("year", "YE")],
)
def test_resampling_matches_pandas(spark, period, rule):
    timestamps = [
        datetime(2021, 12, 31, 23, 59),
        datetime(2024, 2, 25),
        datetime(2024, 2, 29, 8),
    ]
    sales = pd.Series([1.0, -2.0, 4.0], timestamps)
    df = create_small_df(spark, sales.items(), "ts timestamp_ntz, amount double")
    expected = sales.resample(rule).sum()
    resampled_df = series.resample_sum(df, "ts", "amount", period=period)
    assert collect_sorted_rows(resampled_df) == list(zip(expected.index.date, expected))


def test_time_split_uses_fallback_at_600_points_but_not_601(spark):
    rows = [(length, day) for length in (600, 601) for day in range(length)]
    split_df = series.time_split(
        create_small_df(spark, rows, "length int, day int"), ["length"], "day"
    )
    valid_groups = split_df.where("is_valid").groupBy(
        "length", "used_fallback", "is_train"
    )
    assert collect_sorted_rows(valid_groups.agg(F.min("row_no"), F.max("row_no"))) == [
        (600, True, True, 457, 570),
        (601, False, False, 571, 601),
    ]
