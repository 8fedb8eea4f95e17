"""DuckDB reference queries for the contents of two streaming sink tables after all input is processed."""

from tallycast.plans.ledger_sql import CLEAN_INVOICES
from tallycast.plans.prices_sql import PRICE_HISTORY_UPSERT

BRANCH_MONTH_TOTALS = f"""
SELECT branch, last_day(invoice_ts) AS ds, count(*) AS n_invoices, fsum(amount) AS y
FROM ({CLEAN_INVOICES}) GROUP BY ALL"""

LATEST_CLOSES = f"""
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date,
       list(close_price ORDER BY trade_date) AS closes, count(*) = 30 AS is_ready
FROM (
    SELECT * FROM ({PRICE_HISTORY_UPSERT})
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) <= 30
) GROUP BY symbol"""
