import numpy as np
import pytest

from tallycast.models.linear import LinearModel, fit_linear
from tallycast.plans import houses, pizzas, students
from tallycast.workspace import create_small_df
from tests.support import (
    to_sorted_pandas,
    sql_to_pandas,
    collect_sorted_rows,
    write_table,
)


def test_pizza_regression_fits_linear_prices_exactly(spark, tmp_path):
    input_dir = write_table(
        tmp_path, "pizzas", {"diameter": [8, 10, 12], "price": [10, 13, 16]}
    )
    assert collect_sorted_rows(pizzas.pizza_price_run(spark, input_dir))[
        -1
    ] == pytest.approx((20, 0, None, 28, 1.5, -2))


def test_house_regression_matches_hand_calculated_values(spark, tmp_path):
    listings = {
        "size_sqft": [1000, 1500, 2000, 1200, 1800],
        "bedrooms": [2, 3, 3, 2, 4],
        "price": [150, 220, 280, 170, 260],
    }
    (result,) = collect_sorted_rows(
        houses.house_price_run(spark, write_table(tmp_path, "houses", listings))
    )
    assert result == pytest.approx(
        (5, 3620 / 347, 43 / 347, 2440 / 347, 4.495677, 0.998205, 229.798271)
    )


def test_collinear_house_features_produce_null_coefficients(spark, tmp_path):
    listings = {
        "size_sqft": [500, 1000, 1500],
        "bedrooms": [1, 2, 3],
        "price": [90, 150, 220],
    }
    result = houses.house_price_run(spark, write_table(tmp_path, "houses", listings))
    assert collect_sorted_rows(result) == [(3, *[None] * 6)]


def test_rank_deficient_fit_selects_and_saves_minimum_norm_solution(spark, folder):
    rows = [(x, 2 * x, 7, 1 + 10 * x) for x in range(5)]
    model = fit_linear(
        create_small_df(spark, rows, "a int, b int, c int, y int"), "abc", "y"
    )
    assert model.terms == pytest.approx({"intercept": 1, "a": 2, "b": 4, "c": 0})
    assert not model.is_unique
    model.save(folder)
    assert LinearModel.load(folder) == model


def test_pass_probability_increases_over_observed_study_hours(spark, data_dir, duck):
    hours = sql_to_pandas(duck, "FROM students WHERE isfinite(study_hours)").study_hours
    curve = to_sorted_pandas(students.student_pass_curve(spark, data_dir))
    np.testing.assert_allclose(
        curve.study_hours, np.linspace(hours.min(), hours.max(), 300)
    )
    assert curve.probability.is_monotonic_increasing


def test_pass_curve_is_empty_when_all_students_pass(spark, tmp_path):
    columns = {
        "student_id": [1, 2, 3],
        "study_hours": [1.0, 2.0, 3.0],
        "passed": [1, 1, 1],
    }
    assert students.student_pass_curve(
        spark, write_table(tmp_path, "students", columns)
    ).isEmpty()
