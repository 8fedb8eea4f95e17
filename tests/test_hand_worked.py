"""Test queries against hand-calculated results on small synthetic tables."""

import math
from datetime import date, datetime

import pytest

from tallycast.plans import houses, ledger, pizzas, prices, spam
from tallycast.sources.tables import read_table
from tests.support import (
    to_sorted_pandas,
    collect_sorted_rows,
    write_invoices_table,
    write_table,
)


def test_duplicate_counts(spark, tmp_path):
    rows = [("soon", name, 1) for name in ("A", "A", "A", "a", "A ", None, None, "")]
    assert collect_sorted_rows(
        ledger.invoice_duplicate_count(spark, write_invoices_table(tmp_path, rows))
    ) == [("Main", 8, 5, 3, 2)]


def test_infers_date_order_per_branch(spark, tmp_path, folder):
    """North's dates are ambiguous and default to month-first; more of South's parse as day-first."""
    branch_dates = [
        ("01/02/2024", "North"),
        ("soon", "North"),
        ("01/02/2024 10:00:00", "South"),
        ("31/12/2022", " South"),
    ]
    branch_dates += [
        ("30/12/2022", "South"),
        ("12/31/2022", "South"),
        ("2024-03-04", "South"),
    ]
    raw_df = read_table(
        spark,
        write_invoices_table(
            tmp_path, [(raw_date, "A", 1, branch) for raw_date, branch in branch_dates]
        ),
        "invoices",
    )
    assert collect_sorted_rows(
        ledger.load_regional_ledgers(raw_df, folder.path).select("row_id", "invoice_ts")
    ) == [
        (0, datetime(2024, 1, 2)),
        (2, datetime(2024, 2, 1, 10)),
        (3, datetime(2022, 12, 31)),
        (4, datetime(2022, 12, 30)),
        (6, datetime(2024, 3, 4)),
    ]
    assert collect_sorted_rows(folder.read_table("date_orders")) == [
        ("North", "month_first", 1, 1),
        ("South", "day_first", 4, 1),
    ]


def test_recursive_linear_forecast(spark, tmp_path):
    """Each closing price of A is twice the previous one plus 1. B has only one lagged pair and gets no forecast."""
    columns = {
        "symbol": ["A"] * 4 + ["B"] * 2,
        "trade_date": [date(2024, 1, day) for day in (2, 3, 4, 5, 2, 3)],
        "close_price": [1.0, 3.0, 7.0, 15.0, 1.0, 2.0],
        "fetched_at": [datetime(2024, 2, 1)] * 6,
    }
    result = prices.price_linear_recursive_forecast(
        spark, write_table(tmp_path, "share_prices", columns)
    )
    result = to_sorted_pandas(result, "step")
    assert result.yhat.tolist() == pytest.approx(
        [2**power - 1 for power in range(5, 15)]
    )
    assert result.forecast_date.tolist() == [date(2024, 1, day) for day in range(6, 16)]


def test_term_counts(spark, tmp_path):
    columns = {
        "message_id": [1, 2, 3, 4],
        "spam_label": ["ham", "spam", None, "ham"],
        "message": ["Win, win a café", "go WIN", "unseen go go", None],
    }
    result = spam.message_term_counts(spark, write_table(tmp_path, "messages", columns))
    assert collect_sorted_rows(result) == [
        (1, "café", 0, 1),
        (1, "win", 2, 2),
        (2, "go", 1, 1),
        (2, "win", 2, 1),
        (3, "go", 1, 2),
    ]


def test_linear_regression_per_shop(spark, tmp_path):
    columns = {
        "shop_id": [1, 1, 1, 2, 2, 3],
        "diameter": [8, 10, 12, 9, 9, None],
        "price": [10, 13, 16, 5, 8, 1],
    }
    result = to_sorted_pandas(
        pizzas.pizza_shop_regressions(spark, write_table(tmp_path, "pizzas", columns))
    )
    assert result.to_numpy().ravel() == pytest.approx(
        [1, 3, 1.5, -2, 28, 2, 2, 0, 6.5, 6.5]
    )


def test_house_cross_validation(spark, tmp_path):
    """The four corner points lie on a plane and the centre is 6 above it. Each held-out corner has an error of 4."""
    sizes = [100, 300, 100, 300, 200]
    bedrooms = [1, 1, 3, 3, 2]
    columns = {
        "house_id": range(5),
        "size_sqft": sizes,
        "bedrooms": bedrooms,
        "price": [110, 310, 130, 330, 226],
    }
    result = to_sorted_pandas(
        houses.house_cross_validation(spark, write_table(tmp_path, "houses", columns))
    )
    assert result.mae.tolist() == pytest.approx([4, 4, 4, 4, 6])
    assert result.cv_mae[0] == pytest.approx(4.4)
