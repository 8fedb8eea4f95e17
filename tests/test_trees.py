import numpy as np
import pandas as pd
import pytest

from tallycast.models.tabular import TabularClassifier
from tallycast.operators import splits
from tallycast.plans import flowers, flowers_sql, quotations, quotations_sql
from tallycast.sources.folders import Folder
from tallycast.sources.tables import read_table
from tests.support import (
    to_sorted_pandas,
    read_result,
    reference_train_test_split,
    sql_to_pandas,
)


def predict_with_reference_tree(
    samples: pd.DataFrame, max_depth: int, min_samples_split: int
) -> pd.Series:
    """Return predictions from a squared-error regression tree fitted by exhaustive threshold search."""
    split_masks = [
        samples[feature] <= threshold
        for feature in "ab"
        for threshold in np.unique(samples[feature])[:-1]
    ]
    if max_depth == 0 or len(samples) < min_samples_split or not split_masks:
        return pd.Series(samples.y.mean(), samples.index)
    y = samples.y.to_numpy()
    left_mask = min(
        split_masks,
        key=lambda split: sum(y[mask].var() * mask.sum() for mask in (split, ~split)),
    )
    return pd.concat(
        [
            predict_with_reference_tree(samples[mask], max_depth - 1, min_samples_split)
            for mask in (left_mask, ~left_mask)
        ]
    )


def count_majority_baseline_errors(y_train: pd.Series, y_test: pd.Series) -> int:
    return (y_test != y_train.mode()[0]).sum()


def test_flower_tree_nodes_match_training_data_and_predictions(spark, data_dir, duck):
    train, test = reference_train_test_split(
        sql_to_pandas(duck, flowers_sql.VALID_FLOWERS), "flower_id"
    )
    nodes = to_sorted_pandas(flowers.flower_tree_nodes(spark, data_dir))
    result = to_sorted_pandas(flowers.flower_tree_run(spark, data_dir))
    assert result.flower_id.equals(test.flower_id)

    samples_by_node = {"T": (train, test)}
    for node in nodes.itertuples():
        node_train, node_test = samples_by_node.pop(node.node_path)
        gini = 1 - np.square(node_train.species.value_counts(normalize=True)).sum()
        assert (node.n_rows, node.predicted) == (
            len(node_train),
            node_train.species.mode()[0],
        )
        assert node.impurity == pytest.approx(gini)
        if node.feature is None:
            assert (result.predicted[node_test.index] == node.predicted).all()
        else:
            assert gini > 0
            for branch, operator in [("L", "<="), ("R", ">")]:
                predicate = f"{node.feature} {operator} {node.threshold!r}"
                samples_by_node[node.node_path + branch] = node_train.query(
                    predicate
                ), node_test.query(predicate)
    assert not samples_by_node

    is_correct = result.predicted == test.species
    assert (~is_correct).sum() < count_majority_baseline_errors(
        train.species, test.species
    ) / 2
    np.testing.assert_allclose(result.accuracy, is_correct.mean())


def test_flower_cross_validation(spark, data_dir):
    result = to_sorted_pandas(flowers.flower_tree_cross_validation(spark, data_dir))
    for _, folds in result.groupby("actual").fold:
        fold_sizes = [len(chunk) for chunk in np.array_split(folds.to_numpy(), 5)]
        assert folds.tolist() == np.repeat(range(5), fold_sizes).tolist()
    is_correct = result.actual == result.predicted
    accuracy = is_correct.groupby(result.fold).mean()
    np.testing.assert_allclose(result.fold_accuracy, result.fold.map(accuracy))
    np.testing.assert_allclose(result.cv_mean, accuracy.mean())
    np.testing.assert_allclose(result.cv_std, accuracy.std(ddof=0))
    assert (~is_correct).sum() < count_majority_baseline_errors(
        result.actual, result.actual
    ) / 2


def test_tree_tuning_supports_multiclass(spark, small_dir, folder):
    result = to_sorted_pandas(
        flowers.flower_tuned_tree_run(spark, small_dir, folder.path)
    )
    assert set(read_result(folder, "classes").task_type) == {"multiclass"}
    assert (result.actual != result.predicted).sum() < count_majority_baseline_errors(
        result.actual, result.actual
    ) / 2


@pytest.fixture(scope="module")
def tuned(spark, data_dir, tmp_path_factory):
    folder = Folder(spark, str(tmp_path_factory.mktemp("quotations")))
    return (
        to_sorted_pandas(quotations.quotation_tree_run(spark, data_dir, folder.path)),
        folder,
    )


def test_tuned_quotation_tree_halves_majority_baseline_errors(tuned, duck):
    result, _ = tuned
    labeled = sql_to_pandas(duck, "FROM quotations WHERE order_success IN (0, 1)")
    train, test = reference_train_test_split(labeled, "quote_id")
    is_correct = result.predicted == test.order_success
    assert result.quote_id.equals(test.quote_id)
    assert (~is_correct).sum() < count_majority_baseline_errors(
        train.order_success, test.order_success
    ) / 2
    np.testing.assert_allclose(result.test_accuracy, is_correct.mean())
    np.testing.assert_allclose(result.cv_mean, is_correct.mean(), atol=0.05)


def test_grid_search_selects_first_candidate_with_best_mean_accuracy(tuned):
    result, folder = tuned
    scores = read_result(folder, "grid_scores")
    param_cols = ["criterion", "max_depth", "min_samples_split"]
    candidates = scores.groupby("candidate")
    best_candidate = candidates.accuracy.mean().round(10).idxmax()
    assert len(scores) == 24 * 5
    assert candidates[param_cols].first().loc[17].tolist() == ["entropy", 3, 4]
    assert scores.is_best.equals(scores.candidate == best_candidate)
    assert (
        result[param_cols].iloc[0].tolist()
        == candidates[param_cols].first().loc[best_candidate].tolist()
    )


def test_saved_model_and_reports_match_predictions(spark, data_dir, tuned):
    result, folder = tuned
    quotations_df = read_table(spark, data_dir, "quotations")
    model = TabularClassifier.load(folder / "model")
    reloaded_predictions = (
        to_sorted_pandas(model.with_prediction(quotations_df))
        .set_index("quote_id")
        .predicted
    )
    assert reloaded_predictions[result.quote_id].tolist() == result.predicted.tolist()
    with pytest.raises(ValueError, match=r"Missing required columns \['made_in'\]"):
        model.with_prediction(quotations_df.drop("made_in"))

    confusion_matrix = (
        read_result(folder, "confusion_matrix")
        .set_index(["actual", "predicted"])
        .n_rows
    )
    assert (
        confusion_matrix.to_dict()
        == result.value_counts(["actual", "predicted"]).to_dict()
    )
    assert set(read_result(folder, "classes").task_type) == {"binary"}
    assert len(read_result(folder, "class_scores")) == 4
    assert {"quote_value", "company_type_End User"} <= set(
        read_result(folder, "nodes").feature
    )


def test_open_quotation_scores_match_after_model_reload(spark, data_dir, duck):
    result = to_sorted_pandas(quotations.quotation_saved_model_scoring(spark, data_dir))
    rule_join_sql = (
        f"({quotations_sql.QUOTATION_RULE_LABEL}) JOIN quotations USING (quote_id)"
    )
    rule_labels = sql_to_pandas(
        duck, f"FROM {rule_join_sql} WHERE order_success IS NULL ORDER BY quote_id"
    )
    assert result.quote_id.equals(rule_labels.quote_id)
    assert result.win_probability.equals(result.fitted_probability)
    assert (result.predicted == (result.win_probability > 0.5)).all()
    assert (result.predicted == rule_labels.rule_label).mean() > 0.85


def test_tree_learns_heuristic_labeling_rule(spark, data_dir):
    nodes = to_sorted_pandas(quotations.quotation_rule_tree_nodes(spark, data_dir))
    leaves = nodes[nodes.feature.isna()]
    top_split_features = nodes[nodes.depth < 3].feature.dropna()
    assert np.average(leaves.impurity, weights=leaves.n_rows) < 0.01
    assert not top_split_features.str.startswith(("made_in", "product_category")).any()
