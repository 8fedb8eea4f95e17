"""The revenue queries in DuckDB SQL."""

from tallycast.plans.ledger_sql import CLEAN_INVOICES


def _monthly_revenue_sql(group_key: str) -> str:
    return f"""
    WITH totals AS (
        SELECT {group_key} AS name, date_trunc('month', invoice_ts) AS start, fsum(amount) AS total
        FROM ({CLEAN_INVOICES}) GROUP BY ALL
    ), months AS (
        SELECT name, unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start
        FROM totals GROUP BY name
    )
    SELECT name, last_day(start) AS ds, coalesce(total, 0) AS y,
           avg(y) OVER (PARTITION BY name ORDER BY start ROWS 2 PRECEDING) AS ma3
    FROM months LEFT JOIN totals USING (name, start)"""


MONTHLY_REVENUE = f"SELECT ds, y FROM ({_monthly_revenue_sql('true')})"

BRANCH_MONTHLY_REVENUE = (
    f"SELECT name AS branch, ds, y, ma3 FROM ({_monthly_revenue_sql('branch')})"
)

CUSTOMER_MONTHLY_REVENUE = (
    f"SELECT name AS customer, ds, y, ma3 FROM ({_monthly_revenue_sql('customer')})"
)

REVENUE_FORECAST_MOVING_AVERAGE = f"""
SELECT customer, step::INT AS step, last_day(last_ds + to_months(step::INT)) AS ds, yhat
FROM (
    SELECT customer, max(ds) AS last_ds, arg_max(ma3, ds) AS yhat
    FROM ({CUSTOMER_MONTHLY_REVENUE}) GROUP BY customer
), generate_series(1, 12) AS steps (step)"""

REVENUE_FORECAST_BACKTEST = f"""
WITH series AS ({BRANCH_MONTHLY_REVENUE})
SELECT branch, date_diff('month', origin.ds, later.ds)::INT AS horizon, count(*) AS n_origins,
       avg(abs(origin.ma3 - later.y)) AS mae, sqrt(avg((origin.ma3 - later.y) ** 2)) AS rmse
FROM series AS origin JOIN series AS later USING (branch)
WHERE horizon BETWEEN 1 AND 12 GROUP BY branch, horizon"""

WEEKLY_BRANCH_REVENUE = f"""
WITH totals AS (
    SELECT branch, date_trunc('week', invoice_ts)::DATE + 6 AS ds, fsum(amount) AS y
    FROM ({CLEAN_INVOICES}) GROUP BY ALL
), weeks AS (
    SELECT branch, unnest(generate_series(min(ds), max(ds), INTERVAL 7 DAY))::DATE AS ds
    FROM totals GROUP BY branch
)
SELECT branch, ds, coalesce(y, 0) AS y FROM weeks LEFT JOIN totals USING (branch, ds)"""
