from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallycast.models import bins, boosting, residuals
from tallycast.models.boosting import BoostedModel, Boosting
from tallycast.models.training import feature_array
from tallycast.plans.regression import RegressionTable
from tests.support import to_sorted_pandas, create_large_regression_df


@pytest.fixture(scope="module")
def models(spark) -> tuple[BoostedModel, BoostedModel]:
    """Fit a binned model and an MLlib reference model on the same large table."""
    df = create_large_regression_df(spark)
    fit_args = df, "id", feature_array("abcd"), "y", Boosting(11, 0.3)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            boosting,
            "GBTRegressor",
            lambda **_: pytest.fail("MLlib is too slow at this size."),
        )
        binned_model = BoostedModel.fit(*fit_args)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(boosting, "LARGE_TABLE_ROWS", df.count())
        return binned_model, BoostedModel.fit(*fit_args)


def test_binned_model_matches_mllib_on_large_table(spark, models, folder):
    (binned_model, mllib_model), df, features = (
        models,
        create_large_regression_df(spark).where("id < 3000"),
        feature_array("abcd"),
    )
    binned_model.save(folder)
    expected = to_sorted_pandas(mllib_model.predict(df, features)).predicted
    for model in (binned_model, BoostedModel.load(folder)):
        np.testing.assert_allclose(
            to_sorted_pandas(model.predict(df, features)).predicted, expected, 0, 1e-9
        )
        assert model.importances(spark, "abcd") == pytest.approx(
            mllib_model.importances(spark, "abcd")
        )


def test_binned_model_staged_losses_match_mllib(spark, models):
    actual, expected = (
        model.staged_losses(
            create_large_regression_df(spark), feature_array("abcd"), "y"
        )
        for model in models
    )
    assert len(actual) == 11 and actual == pytest.approx(expected, rel=1e-9)


def test_binned_cross_validation_fold_matches_standalone_fit(spark, monkeypatch):
    monkeypatch.setattr(
        boosting,
        "GBTRegressor",
        lambda **_: pytest.fail("MLlib is too slow at this size."),
    )
    df = create_large_regression_df(spark)
    features = feature_array("abcd")
    settings = Boosting(2, 0.3)
    first_fold = to_sorted_pandas(
        RegressionTable.of(df, "id", "y").cross_validate(settings).where("fold = 0")
    )

    # The model must be the same when the partition count exceeds the aggregation fan-in.
    monkeypatch.setattr(boosting, "_PART_ROWS", 10_000)
    monkeypatch.setattr(residuals, "_FAN_IN", 2)
    standalone_model = BoostedModel.fit(
        df.where("id >= 34000"), "id", features, "y", settings
    )
    expected = to_sorted_pandas(
        standalone_model.predict(df.where("id < 34000"), features)
    )
    np.testing.assert_allclose(first_fold.predicted, expected.predicted, 0, 1e-9)


def test_batches_are_cached_deserialized_and_batch_size_does_not_affect_trees(spark):
    binning_args = (
        create_large_regression_df(spark),
        ["id"],
        feature_array("abcd"),
        F.col("y"),
        256,
        170_000,
        170_000,
    )
    with bins.binned_rows(*binning_args) as binned:
        batch_sizes = binned.parts.map(lambda batch: len(batch[1])).collect()
        assert (
            sum(batch_sizes) == 170_000
            and max(batch_sizes) < 100_000
            and binned.parts.getStorageLevel().deserialized
        )
        merged_rdd = binned.parts.mapPartitions(
            lambda batches: [tuple(map(np.hstack, zip(*batches)))]
        )
        expected = residuals.ShallowTrees.fit(
            replace(binned, parts=merged_rdd), 3, 0.3, 3
        )
        np.testing.assert_equal(
            residuals.ShallowTrees.fit(binned, 3, 0.3, 3).nodes, expected.nodes
        )


def test_staged_losses_accumulate_one_residual_per_row(spark, monkeypatch):
    monkeypatch.delattr(boosting.LeafMasks, "_by_tree")
    stump = [(0, 0, 0.0, 0, 0.5, 1, 2), (0, 1, 1.0), (0, 2, 3.0)]
    model = BoostedModel(
        residuals.ShallowTrees(
            1, [residuals.Node(*node) for node in [*stump, (1, 0, -2.0)]]
        )
    )
    df = spark.range(40_000, numPartitions=3).selectExpr("id % 2 a", "id % 2 * 5 y")
    assert model.staged_losses(df, feature_array("a"), "y") == [
        (1 + 4) / 2,
        (1 + 16) / 2,
    ]
