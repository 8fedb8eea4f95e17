"""The invoice features and baseline metrics in DuckDB SQL."""

from tallycast.plans.common_sql import r_squared
from tallycast.plans.ledger_sql import CLEAN_INVOICES, SPLIT_INVOICES

CUSTOMER_CODES = f"""
SELECT customer, row_number() OVER (ORDER BY customer) - 1 AS customer_code
FROM ({CLEAN_INVOICES}) GROUP BY customer"""

INVOICE_FEATURES = f"""
SELECT row_id, favg(amount) OVER own AS cust_avg, count(*) OVER own AS cust_count, month,
       (isodow(invoice_ts) - 1)::INT AS day_of_week, (day = 1)::INT AS is_month_start,
       (invoice_ts::DATE = last_day(invoice_ts))::INT AS is_month_end,
       dense_rank() OVER (ORDER BY customer) - 1 AS customer_code, amount
FROM ({CLEAN_INVOICES}) WINDOW own AS (PARTITION BY customer)"""

INVOICE_BASELINE_METRICS = f"""
WITH predictions AS (
    SELECT branch, amount, is_test, avg(amount) OVER (PARTITION BY branch) AS branch_mean,
           coalesce(avg(amount) FILTER (NOT is_test) OVER (PARTITION BY customer),
                    avg(amount) FILTER (NOT is_test) OVER ()) AS predicted
    FROM ({SPLIT_INVOICES})
), errors AS (
    SELECT branch, count(*) AS n_test, avg(abs(amount - predicted)) AS mae,
           avg((amount - predicted) ** 2) AS mse, sqrt(mse) AS rmse,
           {r_squared("amount", "predicted")} AS r2
    FROM predictions WHERE is_test AND predicted IS NOT NULL GROUP BY branch
), baselines AS (
    SELECT branch,
           if(min(amount) = max(amount), 0, avg(abs(amount - branch_mean))) AS baseline_mae
    FROM predictions GROUP BY branch
)
SELECT *, 100 * (baseline_mae - mae) / nullif(baseline_mae, 0) AS improvement_pct
FROM errors JOIN baselines USING (branch)"""
