"""Holdouts and folds that depend on row ids alone, never on partitioning or stored order."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.operators.columns import quoted_col
from tallycast.operators.lookup import Lookup
from tallycast.operators.ordering import with_row_index
from tallycast.workspace import run_concurrently

SEED = 42
TEST_FRACTION = 0.2

_DIGEST_LENGTH = 32
_DIGITS_PER_PASS = 3
_MAX_BUCKETS = 16**_DIGITS_PER_PASS


def digest(id_column: str, seed: int = SEED) -> Column:
    """A pseudo-random sort key that any tool can reproduce: the MD5 of ``<seed>:<id>``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), quoted_col(id_column).cast("string")))


@dataclass(frozen=True)
class Holdout:
    """The exact share of a table, rounded up, whose digests sort first.

    The table is neither sorted nor shuffled. Counting rows by digest prefix narrows down the last
    test digest, 4096-fold per pass, and from then on a row's side is a plain comparison.
    """

    key: Column
    last_digest: str
    copies_of_last: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        id_column: str,
        test_share: float = TEST_FRACTION,
        seed: int = SEED,
    ) -> "Holdout":
        if not 0 < test_share < 1:
            raise ValueError(
                f"The test share must lie between 0 and 1, not {test_share}."
            )
        key = digest(id_column, seed)

        def count_by_prefix(start: str, length: int) -> list:
            prefixes = df.filter(key.startswith(start) | key.isNull()).groupBy(
                F.substring(key, 1, length)
            )
            sizes = dict(prefixes.count().collect())
            if None in sizes:
                raise ValueError(
                    f"{sizes[None]} rows have a null '{id_column}' and cannot be split."
                )
            return sorted(sizes.items())

        buckets = count_by_prefix("", _DIGITS_PER_PASS)
        n_wanted = math.ceil(
            Fraction(str(test_share)) * sum(size for _, size in buckets)
        )
        while buckets:
            for prefix, size in buckets:
                if n_wanted <= size:
                    break
                n_wanted -= size
            if len(prefix) == _DIGEST_LENGTH:
                return cls(key, prefix, n_wanted)
            length = (
                _DIGEST_LENGTH
                if size <= _MAX_BUCKETS
                else len(prefix) + _DIGITS_PER_PASS
            )
            buckets = count_by_prefix(prefix, length)
        return cls(key, "", 0)

    @property
    def is_test(self) -> Column:
        return self.key <= self.last_digest

    def test_copies(self, copies: Column) -> Column:
        """For rows that stand for ``copies`` equal rows: how many of those are test rows."""
        at_boundary = self.key == self.last_digest
        return (
            F.when(at_boundary, self.copies_of_last)
            .when(self.is_test, copies)
            .otherwise(0)
        )


def train_test_split(
    df: DataFrame, id_column: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true for exactly ``test_share`` of the rows, rounded up. Ids are unique."""
    return df.withColumn("is_test", Holdout.of(df, id_column, test_share, seed).is_test)


def stable_split(
    df: DataFrame, id_column: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_test`` for about ``test_share`` of the rows; none changes sides as a table grows."""
    limit = f"{int(test_share * 16**_DIGEST_LENGTH):0{_DIGEST_LENGTH}x}"
    refusal = F.raise_error(f"A row with a null '{id_column}' cannot be split.")
    return df.withColumn(
        "is_test", F.coalesce(digest(id_column, seed) < limit, refusal)
    )


def get_train_and_test(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The training rows and the test rows of a split table."""
    return split.filter(~F.col("is_test")), split.filter("is_test")


def with_folds(
    df: DataFrame,
    order: Sequence[Column | str],
    n_folds: int = 5,
    stratify_by: str | None = None,
) -> DataFrame:
    """Add ``fold``: consecutive blocks in the given order, the first ones a row longer if need be.

    With ``stratify_by``, each class of that non-null column is cut on its own, so that every fold
    keeps the class shares. A class is still numbered by many tasks.
    """
    if stratify_by is None:
        rows = with_row_index(df, order, "_position")
        rows = rows.withColumns({"_first": F.lit(0), "_size": F.lit(rows.count())})
    else:
        rows = with_row_index(df, [stratify_by, *order], "_position")
        classes = rows.groupBy(stratify_by).agg(
            F.min("_position").alias("_first"), F.count("*").alias("_size")
        )
        rows = Lookup.of(classes, [stratify_by]).attach(rows)

    place = F.col("_position") - F.col("_first")
    short = F.floor(F.col("_size") / n_folds)
    n_long = F.col("_size") % n_folds
    in_long_fold = place < n_long * (short + 1)
    fold = F.when(in_long_fold, place / (short + 1)).otherwise(
        F.try_divide(place - n_long, short)
    )
    return rows.select(
        *map(quoted_col, df.columns), F.floor(fold).cast("int").alias("fold")
    )


def cross_val_predict(
    rows: DataFrame, fit_and_predict: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Predict each ``fold`` with a model fitted on the others. The folds are fitted side by side.

    ``fit_and_predict`` gets the training rows and the held-out rows and returns the latter scored.
    """
    folds = sorted(row.fold for row in rows.select("fold").distinct().collect())
    if len(folds) < 2:
        raise ValueError("There are too few rows to fill two folds.")
    fits = [
        partial(
            fit_and_predict,
            rows.filter(rows.fold != fold),
            rows.filter(rows.fold == fold),
        )
        for fold in folds
    ]
    return reduce(DataFrame.unionByName, run_concurrently(rows.sparkSession, fits))
