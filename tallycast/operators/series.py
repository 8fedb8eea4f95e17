"""Operations on multiple time series, each identified by its key columns.

A series has at most one row per day, so window partitions are bounded by the date range regardless
of key skew in the raw data. Raw rows are reduced to that grain using map-side partial aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.dates import month_end, month_number
from tallycast.functions.numeric import money_sum
from tallycast.operators.columns import unique_column_name

# Supported periods and their lengths. Weeks end on Sunday.
DAYS_IN = {"day": 1, "week": 7}
MONTHS_IN = {"month": 1, "quarter": 3, "year": 12}


def period_totals(
    df: DataFrame,
    timestamp_column: str,
    amount_column: str,
    keys: Sequence[str] = (),
    period: str = "month",
) -> DataFrame:
    """Sum amounts per non-empty period into ``(keys..., ds, y)``, where ``ds`` is the period end date."""
    ds = _period_end(F.col(timestamp_column), period)
    return df.groupBy(*keys, ds.alias("ds")).agg(
        money_sum(F.col(amount_column)).alias("y")
    )


def resample_sum(
    df: DataFrame,
    timestamp_column: str,
    amount_column: str,
    keys: Sequence[str] = (),
    period: str = "month",
) -> DataFrame:
    """Return ``period_totals`` with gaps zero-filled between each series' first and last period."""
    return fill_gaps(
        period_totals(df, timestamp_column, amount_column, keys, period),
        keys,
        ["y"],
        period,
    )


def fill_gaps(
    totals_df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    period: str = "month",
) -> DataFrame:
    """Insert zero-valued rows for missing periods within each series. ``ds`` is the period end date."""
    next_ds = F.lead("ds").over(Window.partitionBy(*keys).orderBy("ds"))
    n_missing = F.coalesce(_periods_between(F.col("ds"), next_ds, period) - 1, F.lit(0))
    offset = F.col("later")
    gaps_df = totals_df.withColumn("n_missing", n_missing)
    return gaps_df.withColumn(
        "later", F.explode(F.sequence(F.lit(0), "n_missing"))
    ).select(
        *keys,
        _shift_period_end(F.col("ds"), offset, period).alias("ds"),
        *(
            F.when(offset == 0, F.col(name)).otherwise(0).alias(name)
            for name in value_columns
        ),
    )


def rolling_mean(
    value_column: str, keys: Sequence[str], order_by: str, length: int = 3
) -> Column:
    """Return the trailing mean over ``length`` rows, using partial windows at the start of a series."""
    return F.avg(value_column).over(
        Window.partitionBy(*keys).orderBy(order_by).rowsBetween(1 - length, 0)
    )


def collect_ordered_values(value_column: Column | str, order_by: str) -> Column:
    """Aggregate the values of a series into an array, oldest first."""
    points = F.collect_list(
        F.named_struct(F.lit("order"), order_by, F.lit("value"), value_column)
    )
    return F.sort_array(points)["value"]


def lag_windows(
    df: DataFrame,
    value_column: str,
    keys: Sequence[str],
    order_by: str,
    length: int = 30,
) -> DataFrame:
    """Add the previous ``length`` values as ``lags``, oldest first, and drop rows with missing lags."""
    window = Window.partitionBy(*keys).orderBy(order_by)
    # Use lags and running counts, which update incrementally; Spark would recompute a sliding frame for every row.
    lags = F.array(
        *(F.lag(value_column, offset).over(window) for offset in range(length, 0, -1))
    )
    frames = (
        window.rowsBetween(Window.unboundedPreceding, -offset)
        for offset in (1, length + 1)
    )
    n_preceding, n_before_lags = (F.count(value_column).over(frame) for frame in frames)
    is_full = unique_column_name(df, "is_whole")
    return (
        df.withColumns({"lags": lags, is_full: n_preceding - n_before_lags == length})
        .filter(is_full)
        .drop(is_full)
    )


def time_split(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    window_length: int = 30,
    train_percent: int = 95,
    fallback_percent: int = 80,
) -> DataFrame:
    """Split each series chronologically, flagging early rows for training and the rest for validation.

    If the validation set is too short for one lag window, the training rows after ``fallback_percent``
    are used instead. This leakage makes the validation error optimistic, so ``used_fallback`` flags it.
    """
    window = Window.partitionBy(*keys).orderBy(order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_no = F.row_number().over(window)
    n_rows = F.count("*").over(unbounded_window)
    n_train = F.floor(n_rows * train_percent / 100)
    is_train = row_no <= n_train
    needs_fallback = n_rows - n_train <= window_length
    is_train_tail = is_train & (row_no > F.floor(n_train * fallback_percent / 100))
    return df.withColumns(
        {
            "row_no": row_no,
            "is_train": is_train,
            "is_valid": F.when(needs_fallback, is_train_tail).otherwise(~is_train),
            "used_fallback": needs_fallback,
        }
    )


def minmax_scale(df: DataFrame, value_column: str, keys: Sequence[str]) -> DataFrame:
    """Scale each series to [0, 1], adding ``low``, ``high`` and ``scaled``. Constant series scale to 0."""
    window = Window.partitionBy(*keys)
    bounds_df = df.withColumns(
        {
            "low": F.min(value_column).over(window),
            "high": F.max(value_column).over(window),
        }
    )
    scaled = F.try_divide(
        F.col(value_column) - F.col("low"), F.col("high") - F.col("low")
    )
    return bounds_df.withColumn("scaled", F.coalesce(scaled, F.lit(0.0)))


def inverse_minmax_scale(scaled: Column) -> Column:
    """Invert ``minmax_scale`` using ``low`` and ``high``, capping at ``high`` to guard against rounding error."""
    return F.least(
        F.col("low") + scaled * (F.col("high") - F.col("low")), F.col("high")
    )


def _period_end(timestamp: Column, period: str) -> Column:
    day = timestamp.cast("date")
    if period == "day":
        return day
    if period == "week":
        return F.date_add(day, 6 - F.weekday(day))
    if period == "month":
        return F.last_day(day)
    if period in MONTHS_IN:
        return month_end(F.trunc(day, period), MONTHS_IN[period] - 1)
    raise ValueError(
        f"Unknown period '{period}'; choose from {[*DAYS_IN, *MONTHS_IN]}."
    )


def _periods_between(from_date: Column, to_date: Column, period: str) -> Column:
    if period in DAYS_IN:
        return (F.datediff(to_date, from_date) / DAYS_IN[period]).cast("int")
    return ((month_number(to_date) - month_number(from_date)) / MONTHS_IN[period]).cast(
        "int"
    )


def _shift_period_end(end_date: Column, n_periods: Column, period: str) -> Column:
    if period in DAYS_IN:
        return F.date_add(end_date, n_periods * DAYS_IN[period])
    return month_end(end_date, n_periods * MONTHS_IN[period])
