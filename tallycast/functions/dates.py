"""Calendar arithmetic on timezone-naive timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    date = timestamp.cast("date")
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "year_month": F.concat_ws("-", F.year(date), F.lpad(F.month(date), 2, "0")),
    }


def calendar_flags(timestamp: Column) -> dict[str, Column]:
    """Return the day of the week (Monday = 0) and 0/1 flags for month start and month end."""
    date = timestamp.cast("date")
    return {
        "day_of_week": F.weekday(date),
        "is_month_start": (F.dayofmonth(date) == 1).cast("int"),
        "is_month_end": (date == F.last_day(date)).cast("int"),
    }


def shift_days(timestamp: Column, days: int) -> Column:
    """Shift a timestamp by a number of 24-hour days, preserving the time of day."""
    return timestamp + F.make_dt_interval(F.lit(days))


def elapsed_days(start: Column, end: Column) -> Column:
    """Count 24-hour periods (not calendar days) from ``start`` to ``end``, rounded down."""
    return F.floor((end - start).cast("bigint") / SECONDS_PER_DAY).cast("int")


def month_end(timestamp: Column, month_offset: Column | int = 0) -> Column:
    return F.last_day(F.add_months(timestamp.cast("date"), month_offset))


def month_number(date: Column) -> Column:
    """Return an index that increases by one with each calendar month."""
    return 12 * F.year(date) + F.month(date)


def explode_forecast_steps(horizon: int) -> Column:
    """Generate one row per forecast step, from 1 to ``horizon``."""
    if horizon < 1:
        raise ValueError(f"The horizon must be at least 1, not {horizon}.")
    return F.explode(F.sequence(F.lit(1), F.lit(horizon)))
