"""The ledger queries in DuckDB SQL."""

from tallycast.plans.common_sql import DECIMAL_PATTERN, split, trim_sql

_ISO_DATE = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
_US_DATE = r"\d\d/\d\d/\d{4}"

PARSED_INVOICES = f"""
WITH texts AS (
    SELECT row_id, {trim_sql("branch")} AS branch,
           nullif({trim_sql("inv_no")}, '') AS invoice_no,
           nullif({trim_sql("customer_name")}, '') AS customer,
           {trim_sql("inv_date")} AS date_text, {trim_sql("document_total")} AS total_text
    FROM invoices
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_text, '{_ISO_DATE}')
                THEN try_cast(date_text AS TIMESTAMP)
                WHEN regexp_full_match(date_text, '{_US_DATE}')
                THEN try_strptime(date_text, '%m/%d/%Y') END AS moment,
           CASE WHEN regexp_full_match(total_text, '{DECIMAL_PATTERN}')
                THEN try_cast(total_text AS DOUBLE) END AS total
    FROM texts
)
SELECT row_id, branch, invoice_no, customer,
       CASE WHEN year(moment) BETWEEN 1678 AND 2261 THEN moment END AS invoice_ts,
       CASE WHEN isfinite(total) THEN total END AS amount
FROM typed"""

CLEAN_INVOICES = f"""
SELECT row_id, invoice_no, invoice_ts, coalesce(customer, 'UNKNOWN') AS customer,
       coalesce(amount, 0) AS amount, branch, year(invoice_ts)::INT AS year,
       month(invoice_ts)::INT AS month, day(invoice_ts)::INT AS day,
       strftime(invoice_ts, '%Y-%m') AS year_month
FROM ({PARSED_INVOICES}) WHERE invoice_ts IS NOT NULL"""

INVOICE_CLEANING_AUDIT = f"""
SELECT branch, count(*) AS n_rows, count(*) - count(invoice_ts) AS n_undated,
       count(invoice_ts) AS n_kept,
       count(invoice_ts) FILTER (amount IS NULL) AS n_zeroed,
       count(invoice_ts) FILTER (amount < 0) AS n_negative,
       count(invoice_ts) FILTER (customer IS NULL) AS n_no_customer,
       count(invoice_ts) FILTER (invoice_no IS NULL) AS n_no_number
FROM ({PARSED_INVOICES}) GROUP BY branch"""

INVOICE_SEQUENCE_NUMBERS = f"""
SELECT row_id, (row_number() OVER (ORDER BY row_id))::VARCHAR AS invoice_no, invoice_ts
FROM ({PARSED_INVOICES}) QUALIFY invoice_ts IS NOT NULL"""

INVOICE_CSV_EXPORT = f"""
SELECT row_id, invoice_no, invoice_ts, customer, amount FROM ({CLEAN_INVOICES})"""

INVOICE_SUMMARY = f"""
SELECT count(*) AS n_rows, min(invoice_ts)::DATE AS date_start, max(invoice_ts)::DATE AS date_end,
       coalesce(fsum(amount), 0) AS total_revenue
FROM ({CLEAN_INVOICES})"""

INVOICE_DUPLICATE_COUNT = """
SELECT branch, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct,
       sum(copies - 1)::BIGINT AS n_duplicates, count(*) FILTER (copies > 1) AS n_repeated
FROM (SELECT * EXCLUDE (row_id), count(*) AS copies FROM invoices GROUP BY ALL)
GROUP BY branch"""

RECENT_INVOICES = f"""
SELECT * FROM ({INVOICE_CSV_EXPORT})
QUALIFY invoice_ts > max(invoice_ts) OVER () - INTERVAL 90 DAY"""

SPLIT_INVOICES = split(CLEAN_INVOICES, "row_id")

INVOICE_TRAIN_TEST_SPLIT = f"SELECT row_id, is_test FROM ({SPLIT_INVOICES})"

INVOICE_STABLE_SPLIT = f"""
SELECT row_id, ('0x' || md5('42:' || row_id)[:15])::BIGINT / 16 ** 15 < 0.2 AS is_test
FROM ({CLEAN_INVOICES})"""
