import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tallycast.models.boosting import LOGISTIC, SQUARED, BoostedModel, Boosting
from tallycast.models.training import feature_array
from tallycast.operators import inspection
from tallycast.plans import employees, patients
from tallycast.plans.employees_sql import EMPLOYEE_ENCODED_FEATURES
from tallycast.plans.regression import MAIN_BOOSTING, RegressionTable
from tallycast.workspace import create_small_df
from tests.support import (
    to_sorted_pandas,
    fit_least_squares,
    read_result,
    reference_train_test_split,
    sql_to_pandas,
    build_design_matrix,
)

SYNTHETIC_FEATURES = ["step", "slope", "noise"]


def assert_consistent_run(
    result, folder, rows, id_column: str, target: str, n_trees: int
) -> None:
    """Assert that the returned metrics and saved reports match the input rows and predictions."""
    train, test = reference_train_test_split(rows, id_column, seed=0)
    errors = result.predicted - test[target]
    baseline_mae = (rows[target] - rows[target].mean()).abs().mean()
    expected = {
        "mae": errors.abs().mean(),
        "rmse": np.sqrt(np.square(errors).mean()),
        "r2": 1 - np.square(errors).mean() / test[target].var(ddof=0),
        "target_mean": rows[target].mean(),
        "target_std": rows[target].std(ddof=0),
        "baseline_mae": baseline_mae,
        "improvement_pct": 100 * (1 - errors.abs().mean() / baseline_mae),
    }
    assert result[id_column].equals(test[id_column])
    assert result.iloc[0][list(expected)].to_dict() == pytest.approx(expected)

    losses = read_result(folder, "staged_loss").sort_values("round_no")
    assert losses.round_no.tolist() == list(range(1, n_trees + 1))
    assert losses.train_loss.is_monotonic_decreasing
    assert losses.train_loss.max() <= train[target].var(ddof=0)
    assert losses.test_loss.iloc[-1] == pytest.approx(expected["rmse"] ** 2)
    assert sorted(read_result(folder, "split_sizes").n_rows) == [len(test), len(train)]
    np.testing.assert_allclose(
        read_result(folder, "permutation_importance").base_r2, expected["r2"]
    )

    split_importance = read_result(folder, "feature_importance").set_index("feature")
    permutation_ranks = (
        read_result(folder, "permutation_importance").groupby("feature").place.first()
    )
    correlation = train[split_importance.index].corrwith(train[target]).abs()
    most_correlated = correlation.nlargest(2).index
    assert split_importance.importance.sum() == pytest.approx(1)
    np.testing.assert_allclose(split_importance.abs_correlation, correlation)
    assert split_importance.is_top_three[most_correlated].all()
    assert (permutation_ranks[most_correlated] <= 3).all()


def run_reference_boosting(
    x_train, labels, x_test, n_trees: int, learning_rate: float, loss: str = SQUARED
) -> tuple:
    """Fit gradient-boosted depth-3 trees with exhaustive split search. The first tree has weight 1.

    Returns the test scores after each tree and the normalised, gain-based feature importances.
    """
    x_all = np.vstack([x_train, x_test])
    n_train = len(x_train)
    ranks = [np.unique(column, return_inverse=True)[1] for column in x_all.T]
    scores = np.zeros(len(x_all))
    staged_scores = []
    feature_gains = np.zeros(len(ranks))

    def grow_tree(indices: np.ndarray, depth: int) -> None:
        train_indices = indices[indices < n_train]
        total = target[train_indices].sum()
        best_gain = 1e-9
        split = None
        for feature, rank in enumerate(ranks if depth else []):
            left_sum = np.bincount(rank[train_indices], target[train_indices]).cumsum()
            n_left = np.bincount(rank[train_indices]).cumsum()
            thresholds = np.flatnonzero((n_left > 0) & (n_left < len(train_indices)))
            left_sum = left_sum[thresholds]
            n_left = n_left[thresholds]
            gain = (
                left_sum**2 / n_left
                + (total - left_sum) ** 2 / (len(train_indices) - n_left)
                - total**2 / len(train_indices)
            )
            if gain.max(initial=0) > best_gain + 1e-9:
                best_gain = gain.max()
                split = (feature, rank[indices] <= thresholds[gain.argmax()])
        if split is None:
            scores[indices] += weight * total / len(train_indices)
        else:
            feature_gains[split[0]] += weight * (2 - weight) * best_gain
            grow_tree(indices[split[1]], depth - 1)
            grow_tree(indices[~split[1]], depth - 1)

    signs = 2 * labels - 1
    target, weight = (labels if loss == SQUARED else signs), 1.0
    for _ in range(n_trees):
        grow_tree(np.arange(len(x_all)), depth=3)
        staged_scores.append(scores[n_train:].copy())
        train_scores, weight = scores[:n_train], learning_rate
        target = (
            labels - train_scores
            if loss == SQUARED
            else 4 * signs / (1 + np.exp(2 * signs * train_scores))
        )
    return np.array(staged_scores), feature_gains / feature_gains.sum()


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic data whose target is a step function of one feature and linear in another; a third is noise."""
    rng = np.random.default_rng(5)
    points = rng.integers(0, 10, (600, 3))
    y = 10 * (points[:, 0] > 4) + points[:, 1] + rng.normal(size=600)
    won = (y + rng.normal(0, 5, 600) > 12).astype(int)
    rows = zip(range(600), *points.T, y, won)
    return create_small_df(
        spark, rows, "id int, step int, slope int, noise int, y double, won int"
    )


@pytest.mark.parametrize(("label", "loss"), [("y", SQUARED), ("won", LOGISTIC)])
def test_boosting_matches_greedy_reference_implementation(spark, planted, label, loss):
    features = feature_array(SYNTHETIC_FEATURES)
    rows = to_sorted_pandas(planted)
    model = BoostedModel.fit(
        planted.repartition(7), "id", features, label, Boosting(12, 0.3), loss
    )
    points = rows[SYNTHETIC_FEATURES].to_numpy()
    labels = rows[label].to_numpy()
    staged_scores, expected_importances = run_reference_boosting(
        points, labels, points, 12, 0.3, loss
    )
    expected = (
        staged_scores[-1]
        if loss == SQUARED
        else 1 / (1 + np.exp(-2 * staged_scores[-1]))
    )
    np.testing.assert_allclose(
        to_sorted_pandas(model.predict(planted, features)).predicted,
        expected,
        rtol=1e-6,
    )
    if loss == SQUARED:
        assert model.staged_losses(planted, features, label) == pytest.approx(
            np.square(labels - staged_scores).mean(1)
        )
        assert list(
            model.importances(spark, SYNTHETIC_FEATURES).values()
        ) == pytest.approx(expected_importances)


def test_shallow_tree_predictions_match_mllib_without_calling_transform(
    spark, planted, monkeypatch
):
    features = feature_array(SYNTHETIC_FEATURES)
    model = BoostedModel.fit(planted, "id", features, "y", Boosting(6, 0.3))
    # Half-integer values fall exactly on the split thresholds.
    points = np.random.default_rng(1).choice(
        [*np.arange(-1, 11, 0.5), np.inf, np.nan], (7_000, 3)
    )
    df = create_small_df(
        spark,
        zip(range(len(points)), *points.T),
        "id int, step double, slope double, noise double",
    )
    expected = to_sorted_pandas(
        model.fitted.transform(
            df.withColumn("features", array_to_vector(features))
        ).drop("features")
    )
    monkeypatch.setattr(
        type(model.fitted),
        "transform",
        lambda *_: pytest.fail("The trees were walked."),
    )
    np.testing.assert_allclose(
        to_sorted_pandas(model.predict(df, features)).predicted,
        expected.prediction,
        0,
        1e-12,
    )


@pytest.mark.parametrize(
    "settings", [(0, 0.1), (10, 0.0), (10, 0.1, 0), (10, 0.1, 3, 1)]
)
def test_rejects_invalid_hyperparameters(settings):
    with pytest.raises(ValueError):
        Boosting(*settings)


def test_constant_target_produces_no_splits(planted):
    fit = RegressionTable.of(planted.withColumn("y", F.lit(0.1)), "id", "y").fit(
        Boosting(2, 0.1)
    )
    np.testing.assert_allclose(
        to_sorted_pandas(fit.predict(fit.test)).predicted, 0.1, rtol=1e-12
    )
    ranked = to_sorted_pandas(fit.feature_importance())
    assert ranked.place.tolist() == [1, 2, 3, 4]
    assert set(ranked.importance) == set(ranked.abs_correlation) == {0}


def test_cross_validation_returns_out_of_fold_predictions(planted):
    table = RegressionTable.of(
        planted.drop("won").withColumnRenamed("noise", "fold"), "id", "y"
    )
    result = to_sorted_pandas(table.cross_validate(Boosting(1, 1.0)))
    rows = to_sorted_pandas(planted)
    assert result.fold.tolist() == np.repeat(range(5), 120).tolist()
    errors = (result.actual - result.predicted).abs().groupby(result.fold)
    np.testing.assert_allclose(result.fold_mae, errors.transform("mean"))
    np.testing.assert_allclose(result.cv_mae, errors.mean().mean())
    assert result.cv_mae[0] < (rows.y - rows.y.mean()).abs().mean() / 3


def test_attrition_model_outperforms_base_rate(spark, data_dir, duck, tmp_path, folder):
    path = tmp_path / "staff.csv"
    duck.execute(
        f"COPY (SELECT * RENAME (employee_id AS EmployeeID) FROM employees) TO '{path}'"
    )
    result = to_sorted_pandas(
        employees.run_attrition_model(spark, str(path), folder.path)
    )
    train, test = reference_train_test_split(
        sql_to_pandas(duck, EMPLOYEE_ENCODED_FEATURES), "employee_id"
    )

    def log_loss(probability) -> float:
        return -np.log(
            np.where(test.attrition_code, probability, 1 - probability)
        ).mean()

    assert result.employee_id.equals(test.employee_id)
    assert log_loss(result.probability) < 0.85 * log_loss(train.attrition_code.mean())
    assert (result.predicted == (result.probability > 0.5)).all()
    np.testing.assert_allclose(
        result.accuracy, (result.predicted == test.attrition_code).mean()
    )
    assert read_result(folder, "confusion_matrix").n_rows.agg(
        ["size", "sum"]
    ).tolist() == [4, len(test)]

    employees_df = employees.employee_encoded_features(spark, data_dir)
    rescored_df = BoostedModel.load(folder / "model").predict(
        employees_df, feature_array(employees.FEATURES)
    )
    predictions_by_employee = (
        to_sorted_pandas(rescored_df).set_index("employee_id").predicted
    )
    assert (
        predictions_by_employee[result.employee_id].tolist()
        == result.probability.tolist()
    )


def test_progression_boosting_outperforms_linear_regression(
    spark, data_dir, duck, folder
):
    result = to_sorted_pandas(
        patients.progression_boosting_run(spark, data_dir, folder.path)
    )
    rows = sql_to_pandas(
        duck, "FROM patients WHERE isfinite(COLUMNS(* EXCLUDE record_id)) ORDER BY ALL"
    )
    assert_consistent_run(
        result, folder, rows, patients.ID, patients.TARGET, n_trees=500
    )

    def compute_linear_errors(train, test):
        weights = fit_least_squares(train, patients.FEATURES, patients.TARGET)
        return build_design_matrix(test, patients.FEATURES) @ weights - test.progression

    holdout_errors = compute_linear_errors(
        *reference_train_test_split(rows, patients.ID, seed=0)
    )
    folds = np.array_split(rows.index, 5)
    fold_maes = [
        compute_linear_errors(rows.drop(fold), rows.loc[fold]).abs().mean()
        for fold in folds
    ]
    assert result.rmse[0] < np.sqrt(np.square(holdout_errors).mean())
    assert result.cv_mae[0] < np.mean(fold_maes)

    train, test = reference_train_test_split(rows, patients.ID, seed=0)
    x_train, x_test = (
        subset[list(patients.FEATURES)].to_numpy() for subset in (train, test)
    )
    assert MAIN_BOOSTING == Boosting(n_trees=500, learning_rate=0.1, max_depth=3)
    staged_scores, expected_importances = run_reference_boosting(
        x_train, train.progression.to_numpy(), x_test, 500, 0.1
    )
    expected_losses = np.square(staged_scores - test.progression.to_numpy()).mean(
        axis=1
    )
    losses = read_result(folder, "staged_loss").set_index("round_no").test_loss
    for n_trees in (20, 50, 100, 500):
        assert losses[n_trees] == pytest.approx(expected_losses[n_trees - 1], rel=0.04)
    importance = (
        read_result(folder, "feature_importance").set_index("feature").importance
    )
    np.testing.assert_allclose(
        importance[list(patients.FEATURES)], expected_importances, atol=0.015
    )

    assert len(read_result(folder, "first_rows")) == 5
    assert (
        len(read_result(folder, "columns"))
        == len(read_result(folder, "statistics")) + 1
        == 12
    )
    assert read_result(folder, "duplicates").n_duplicates[0] > 0


@pytest.mark.parametrize(
    "features", [["step", "slope", "noise", "constant"], ["slope"]]
)
def test_permutation_importance_does_not_call_predict_on_permuted_rows(
    planted, monkeypatch, features
):
    df = planted.withColumn("constant", F.lit(1)).select("id", *features, "y")
    fit = RegressionTable.of(df, "id", "y").fit(Boosting(6, 0.3))
    sort_columns = ("feature", "repeat_no")
    expected = to_sorted_pandas(
        inspection.permutation_importance(fit.test, features, fit.predict, 4),
        *sort_columns,
    )

    scored_row_counts = []
    original_predict = BoostedModel.predict
    monkeypatch.setattr(
        BoostedModel,
        "predict",
        lambda *args: scored_row_counts.append(args[1].count())
        or original_predict(*args),
    )
    actual = to_sorted_pandas(fit.permutation_importance(4), *sort_columns)
    assert scored_row_counts == [fit.test.count()]
    pd.testing.assert_frame_equal(actual, expected, rtol=0, atol=1e-12)
    assert (actual.r2_drop[actual.feature == "constant"] == 0).all()
