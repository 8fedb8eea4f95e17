"""Column expressions that compute scores and labels from coefficients, rules and mappings."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallycast.functions.numeric import sum_columns


def linear_score(intercept: float, coefficients: Mapping[str, float]) -> Column:
    """Return the intercept plus the weighted sum of the named columns, or null if any of them is null."""
    terms = (F.col(name) * float(weight) for name, weight in coefficients.items())
    return sum_columns([F.lit(float(intercept)), *terms])


def sigmoid(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))


def threshold_label(value: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the value is strictly above the threshold, else 0. Null input returns null."""
    return (value > threshold).cast("int")


def rule_score(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true, treating null as false."""
    return sum_columns(F.when(condition, 1).otherwise(0) for condition in conditions)


def map_values(value: Column, mapping: Mapping) -> Column:
    """Look up values in ``mapping``, e.g. to encode or decode labels. Unmapped values become null."""
    entries = (F.lit(item) for entry in mapping.items() for item in entry)
    return F.try_element_at(F.create_map(*entries), value)


def one_hot(value: Column, categories: Sequence) -> Column:
    """One-hot encode a value as an array of doubles. Values not in ``categories`` encode as all zeros."""
    size, zero = len(categories), F.lit(0.0)
    # Every encoding is a slice of one constant array with a single 1.0 in the middle.
    template = F.concat(
        F.array_repeat(zero, size - 1), F.array(F.lit(1.0)), F.array_repeat(zero, size)
    )
    position = F.coalesce(
        F.array_position(F.lit(list(categories)), value), F.lit(0)
    ).cast("int")
    return F.slice(template, size + 1 - position, size)
