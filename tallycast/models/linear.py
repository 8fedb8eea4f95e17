"""Least-squares regression from a single aggregation pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.numeric import is_constant
from tallycast.functions.scoring import linear_score
from tallycast.sources.folders import Folder

INTERCEPT = "intercept"
_TERMS_SCHEMA = "term string, coefficient double, is_unique boolean"

# Standardised features are collinear if a linear combination of them has less variance than this.
_COLLINEARITY_TOLERANCE = 1e-11

_ORIGIN_SAMPLE_ROWS = 101


@dataclass(frozen=True)
class LinearModel:
    """An intercept and named coefficients. ``is_unique`` is false if other solutions fit equally well."""

    intercept: float
    coefficients: dict[str, float]
    is_unique: bool = True

    @property
    def score(self) -> Column:
        return linear_score(self.intercept, self.coefficients)

    @property
    def terms(self) -> dict[str, float]:
        return {INTERCEPT: self.intercept, **self.coefficients}

    def save(self, folder: Folder) -> None:
        rows = [(term, weight, self.is_unique) for term, weight in self.terms.items()]
        folder.write_rows("terms", rows, _TERMS_SCHEMA)

    @staticmethod
    def save_none(folder: Folder) -> None:
        """Record that a run fitted no model, so that a stale model from an earlier run is not loaded."""
        folder.write_rows("terms", [], _TERMS_SCHEMA)

    @classmethod
    def load(cls, folder: Folder) -> Self:
        terms = folder.read_rows("terms")
        if not terms:
            raise ValueError(f"The last run into {folder.path} fitted no model.")
        intercept, *feature_terms = terms
        return cls(
            intercept.coefficient,
            {row.term: row.coefficient for row in feature_terms},
            intercept.is_unique,
        )


def fit_line(x: str, y: str) -> list[Column]:
    """Return ``slope`` and ``intercept`` aggregates that regress y on x per group in a single pass.

    If x is constant, the slope is 0 and the intercept is the mean of y.
    """
    slope = F.when(is_constant(x), 0.0).otherwise(F.regr_slope(y, x))
    return [slope.alias("slope"), (F.avg(y) - slope * F.avg(x)).alias("intercept")]


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit ordinary least squares with an intercept. Expects rows without nulls.

    A rank-deficient fit returns the minimum-norm solution, so a constant feature gets a coefficient of 0.
    MLlib's solver would pick a solution based on feature scales without reporting that it is not unique.
    """
    (moments,) = _Moments.per_group(df, [*features, label], keys=[]).values()
    return moments.solve(features)


def cross_predict_linear(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Add out-of-fold predictions as ``predicted``; null where the fit on the other folds is not unique.

    Moments are additive across folds, so all fits come from one pass.
    """
    grouped_moments = _Moments.per_group(df, [*features, label], keys=["fold"])
    moments_by_fold = {fold: moments for (fold,), moments in grouped_moments.items()}
    predicted = F.lit(None).cast("double")
    for fold in moments_by_fold:
        train_moments = [
            moments
            for other_fold, moments in moments_by_fold.items()
            if other_fold != fold
        ]
        if (
            train_moments
            and (
                model := reduce(_Moments.merge, train_moments).solve(features)
            ).is_unique
        ):
            predicted = F.when(F.col("fold") == fold, model.score).otherwise(predicted)
    return df.withColumn("predicted", predicted)


@dataclass(frozen=True)
class _Moments:
    """Column minima and maxima, and the Gram matrix of a constant 1 and the features and label centred on ``origin``.

    The origin is a sample median. It does not change the fit, but avoids catastrophic cancellation when means
    are large. Spark's built-in covariances need four times the state and fall back from code generation.
    """

    origin: np.ndarray
    low: np.ndarray
    high: np.ndarray
    products: np.ndarray

    @classmethod
    def per_group(
        cls, df: DataFrame, columns: list[str], keys: list[str]
    ) -> dict[tuple, Self]:
        values = [F.col(name).cast("double") for name in columns]
        sample_rows = df.select(values).take(_ORIGIN_SAMPLE_ROWS)
        origin = (
            np.median(sample_rows, axis=0) if sample_rows else np.zeros(len(columns))
        )
        terms = [
            F.lit(1.0),
            *(value - offset for value, offset in zip(values, origin.tolist())),
        ]
        upper_triangle = [F.sum(a * b) for i, a in enumerate(terms) for b in terms[i:]]
        bounds = [F.array(*map(agg_func, values)) for agg_func in (F.min, F.max)]

        groups = {}
        for *key, low, high, sums in (
            df.groupBy(keys).agg(*bounds, F.array(*upper_triangle)).collect()
        ):
            low, high, sums = (
                np.nan_to_num(np.array(stats, float)) for stats in (low, high, sums)
            )
            products = np.zeros((len(terms), len(terms)))
            products[np.triu_indices(len(terms))] = sums
            groups[tuple(key)] = cls(
                origin, low, high, products + np.triu(products, 1).T
            )
        return dict(sorted(groups.items()))

    def merge(self, other: Self) -> "_Moments":
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return _Moments(self.origin, low, high, self.products + other.products)

    def solve(self, features: Sequence[str]) -> LinearModel:
        averages = self.products / max(self.products[0, 0], 1)
        covariance = averages[1:, 1:] - np.outer(averages[0, 1:], averages[0, 1:])
        has_variance = self.low < self.high
        mean = np.where(has_variance, self.origin + averages[0, 1:], self.low)
        active = np.flatnonzero(has_variance[:-1])
        weights, rank = np.zeros(len(features)), 0
        if len(active):
            # Compute the rank from the correlation matrix, since feature scales differ by many orders of magnitude.
            scale = np.sqrt(covariance[active, active])
            correlation = covariance[np.ix_(active, active)] / np.outer(scale, scale)
            eigenvalues, directions = np.linalg.eigh(correlation)
            directions = directions / scale[:, None]
            is_nonzero = eigenvalues > _COLLINEARITY_TOLERANCE
            label_covariance = (
                directions[:, is_nonzero].T @ covariance[active, -1] * has_variance[-1]
            )
            solution = directions[:, is_nonzero] @ (
                label_covariance / eigenvalues[is_nonzero]
            )
            null_basis = np.linalg.qr(directions[:, ~is_nonzero])[0]
            weights[active], rank = solution - null_basis @ (
                null_basis.T @ solution
            ), int(is_nonzero.sum())
        intercept = float(mean[-1] - weights @ mean[:-1])
        return LinearModel(
            intercept, dict(zip(features, weights.tolist())), rank == len(features)
        )
