"""Safe arithmetic for dirty numeric data, and order-independent monetary aggregates."""

import sys
from collections.abc import Iterable
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to the mean in the denominator, so that a zero mean gives a large ratio.
RATIO_EPSILON = 1e-6

# Above this amount, a double cannot represent every whole number of cents exactly.
_MAX_EXACT_AMOUNT = 9e13


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is NaN or infinite. Null input returns null."""
    return F.abs(value) <= sys.float_info.max


def all_finite(columns: Iterable[Column | str]) -> Column:
    return reduce(and_, map(is_finite, columns))


def finite_or_null(value: Column) -> Column:
    number = value.cast("double")
    return F.when(is_finite(number), number)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum one or more column expressions from left to right."""
    return reduce(add, columns)


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace near-zero values with 0 to suppress floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def log_scale(value: Column) -> Column:
    """Return ln(1 + value), or 0 where that is undefined."""
    return F.coalesce(F.log1p(value), F.lit(0.0))


def ratio_to_mean(value: Column, mean: Column) -> Column:
    return F.coalesce(F.try_divide(value, mean + RATIO_EPSILON), F.lit(0.0))


def is_constant(value: Column | str) -> Column:
    """Return whether all values in a group are equal. Avoids variance, which rounding error can make nonzero."""
    return F.min(value) == F.max(value)


def _split_cents_and_remainder(amount: Column) -> tuple[Column, Column]:
    cents = F.when(F.abs(amount) < _MAX_EXACT_AMOUNT, F.rint(amount * 100)).otherwise(
        0.0
    )
    return cents, amount - cents / 100


def money_sum(amount: Column) -> Column:
    """Sum the amounts in a group, exact to the cent regardless of row order.

    Whole cents are summed without rounding error, so a credit note offsets its invoice to exactly zero.
    Fractional cents are summed separately. Unlike a decimal sum, this does not overflow.
    """
    cents, remainder = _split_cents_and_remainder(amount)
    return F.sum(cents) / 100 + F.sum(remainder)


def money_mean(amount: Column) -> Column:
    """Average the amounts in a group, with the same reproducibility as ``money_sum``."""
    cents, remainder = _split_cents_and_remainder(amount)
    return F.try_divide(F.sum(cents), F.count(amount)) / 100 + F.avg(remainder)
