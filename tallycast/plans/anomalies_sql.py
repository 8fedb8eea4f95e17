"""DuckDB SQL for the ratio of each invoice amount to the customer's mean."""

from tallycast.plans.ledger_sql import CLEAN_INVOICES

INVOICE_RATIO_TO_MEAN = f"""
SELECT *, coalesce(amount / nullif(cust_mean + 1e-6, 0), 0) AS ratio
FROM (
    SELECT row_id, customer, amount, count(*) OVER own AS cust_count,
           favg(amount) OVER own AS cust_mean
    FROM ({CLEAN_INVOICES}) WINDOW own AS (PARTITION BY customer)
)"""
