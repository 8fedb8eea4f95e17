"""DuckDB SQL for the customer churn and RFM queries."""

from tallycast.plans.ledger_sql import CLEAN_INVOICES

CUSTOMER_CHURN_LABELS = f"""
SELECT customer, last_ts,
       date_sub('day', last_ts, max(last_ts) OVER () + INTERVAL 1 DAY)::INT AS recency,
       frequency, monetary, (last_ts <= max(last_ts) OVER () - INTERVAL 90 DAY)::INT AS churn
FROM (
    SELECT customer, max(invoice_ts) AS last_ts, count(*) AS frequency, fsum(amount) AS monetary
    FROM ({CLEAN_INVOICES}) GROUP BY customer
)"""

CUSTOMER_RFM = (
    f"SELECT customer, recency, frequency, monetary FROM ({CUSTOMER_CHURN_LABELS})"
)

TOP_LAPSED_CUSTOMERS = f"""
SELECT (row_number() OVER (ORDER BY round(monetary, 2) DESC, customer))::INT AS place,
       customer, last_ts, recency, frequency, monetary
FROM ({CUSTOMER_CHURN_LABELS}) WHERE churn = 1 AND customer <> 'UNKNOWN'
QUALIFY place <= 100"""

CHURN_RATE_HISTORY = f"""
WITH cleaned AS ({CLEAN_INVOICES}), midnights AS (
    SELECT unnest(generate_series(date_trunc('month', min(invoice_ts)), max(invoice_ts),
                                  INTERVAL 1 MONTH)) + INTERVAL 1 MONTH AS midnight
    FROM cleaned
), standing AS (
    SELECT midnight, customer, max(invoice_ts) <= midnight - INTERVAL 90 DAY AS churned
    FROM midnights JOIN cleaned ON invoice_ts < midnight GROUP BY midnight, customer
)
SELECT midnight::DATE - 1 AS ds, count(*) AS n_customers, count(*) FILTER (churned) AS n_churned,
       n_churned / n_customers AS churn_rate
FROM standing GROUP BY midnight"""
