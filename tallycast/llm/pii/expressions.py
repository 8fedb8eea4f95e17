"""Building blocks for working on the spans of a text inside one expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, computing the value once even if the body uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sums or maxima of an array. Doubling the stride takes n log n steps; appending, n²."""

    def widen(done: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            done,
            lambda own, at: F.coalesce(combine(F.get(done, at - stride), own), own),
        )

    def scan(array: Column) -> Column:
        n_steps = F.ceil(F.log2(F.greatest(F.size(array), F.lit(2)))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), n_steps - 1), array, widen)

    return let(values, scan)


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of 12 to 19 digits ends with its Luhn check digit."""

    def weighed(digit: Column, at: Column) -> Column:
        return (
            F.when(at % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weighed),
        F.lit(0),
        lambda a, b: a + b,
    )
    return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)
