import numpy as np
import pytest
from pyspark.sql import functions as F

from tallycast.operators import inspection, metrics
from tallycast.plans import ledger
from tallycast.plans.ledger_sql import CLEAN_INVOICES
from tallycast.workspace import create_small_df
from tests.support import to_sorted_pandas, sql_to_pandas, collect_sorted_rows


def test_regression_metrics_including_constant_targets(spark):
    rows = [
        ("a", 1, 2.0),
        ("a", 5, 2.0),
        ("exact", 3, 3.0),
        ("exact", 3, 3.0),
        ("off", 3, 5.0),
    ]
    groups = create_small_df(
        spark, rows, "name string, actual int, predicted double"
    ).groupBy("name")
    assert collect_sorted_rows(
        groups.agg(metrics.mae(), metrics.mse(), metrics.r2())
    ) == [
        ("a", 2.0, 5.0, -0.25),
        ("exact", 0.0, 0.0, 1.0),
        ("off", 2.0, 4.0, 0.0),
    ]


def test_class_with_no_predictions_scores_zero(spark):
    predictions_df = create_small_df(
        spark, [(0, 0), (0, 0), (0, 0), (1, 0)], "actual int, predicted int"
    )
    confusion_df = metrics.confusion_matrix(predictions_df)
    assert collect_sorted_rows(confusion_df) == [
        (0, 0, 3),
        (0, 1, 0),
        (1, 0, 1),
        (1, 1, 0),
    ]

    report = {
        name: scores
        for name, *scores in metrics.classification_report(confusion_df).collect()
    }
    assert report == {
        "0": pytest.approx([3, 3 / 4, 1, 6 / 7, 0.75]),
        "1": pytest.approx([1, 0, 0, 0, 0.75]),
        "macro avg": pytest.approx([4, 3 / 8, 1 / 2, 3 / 7, 0.75]),
        "weighted avg": pytest.approx([4, 9 / 16, 3 / 4, 9 / 14, 0.75]),
    }


def test_permutation_importance_is_twice_the_explained_variance_ratio(spark):
    formula = 2 * F.get("inputs", 0) + F.get("inputs", 1) + F.get("inputs", 2)
    features = {
        "strong": F.randn(1),
        "weak": F.randn(20),
        "constant": F.lit(1.0),
        "unused": F.randn(40),
    }
    input_df = (
        spark.range(2000)
        .withColumn("inputs", F.array(*features.values()))
        .withColumn("actual", formula)
    )
    importances = inspection.permutation_importance(
        input_df,
        list(features),
        lambda df: df.withColumn("predicted", formula),
        n_repeats=6,
    )
    importances = to_sorted_pandas(importances, "place", "repeat_no")
    ranked = importances.drop_duplicates("feature")
    assert ranked.feature.tolist() == list(features)
    assert ranked.importance.tolist() == pytest.approx(
        [2 * 4 / 5, 2 * 1 / 5, 0, 0], rel=0.1
    )
    assert importances.repeat_no.tolist() == [1, 2, 3, 4, 5, 6] * 4
    assert importances.r2_drop[:6].nunique() == 6
    assert (importances.base_r2 == 1).all()


def test_linspace_grid_includes_finite_min_and_max(spark):
    df = create_small_df(spark, zip([1.0, 3.0, float("inf"), None]), "x double")
    assert collect_sorted_rows(inspection.linspace_grid(df, "x", 3)) == [
        (0, 1.0),
        (1, 2.0),
        (2, 3.0),
    ]


def test_approximate_quartiles_are_within_rank_tolerance(spark, data_dir, duck):
    amounts_by_branch = sql_to_pandas(duck, CLEAN_INVOICES).groupby("branch").amount
    branch_stats = ledger.invoice_quartiles_approx(spark, data_dir).collect()
    assert len(branch_stats) == amounts_by_branch.ngroups
    for row in branch_stats:
        amounts = amounts_by_branch.get_group(row.branch)
        exact_stats = [
            row.n_rows,
            row.mean_value,
            row.std_value,
            row.min_value,
            row.max_value,
        ]
        assert exact_stats == pytest.approx(
            amounts.agg(["size", "mean", "std", "min", "max"]).tolist()
        )
        rank_tolerance = 0.001 * row.n_rows + 1
        for quantile, value in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
            assert (amounts < value).sum() - rank_tolerance <= quantile * row.n_rows
            assert (amounts <= value).sum() + rank_tolerance >= quantile * row.n_rows


def test_approximate_distinct_counts_are_within_tolerance(spark, data_dir, duck):
    exact = sql_to_pandas(
        duck,
        f"""SELECT coalesce(year_month, year::VARCHAR, 'all') AS period, count(*) AS n_rows,
                   count(DISTINCT customer), count(DISTINCT invoice_no)
            FROM ({CLEAN_INVOICES}) GROUP BY ROLLUP (year, year_month) ORDER BY period""",
    )
    estimated = to_sorted_pandas(ledger.invoice_distinct_counts_approx(spark, data_dir))
    assert estimated.iloc[:, :2].equals(exact.iloc[:, :2])
    np.testing.assert_allclose(estimated.iloc[:, 2:], exact.iloc[:, 2:], rtol=0.03)
