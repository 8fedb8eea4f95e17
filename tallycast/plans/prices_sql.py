"""The share price queries in DuckDB SQL."""

from tallycast.plans.common_sql import line

PRICE_HISTORY_UPSERT = """
SELECT symbol, trade_date, close_price, fetched_at,
       min(fetched_at) OVER (PARTITION BY symbol, trade_date) AS first_fetched_at
FROM share_prices WHERE isfinite(close_price)
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, close_price DESC) = 1"""

PRICE_HISTORY = f"""
SELECT symbol, trade_date, close_price FROM ({PRICE_HISTORY_UPSERT})
WHERE trade_date >= DATE '2022-04-01' AND trade_date < DATE '2025-01-01'"""

PRICE_LAST_HUNDRED = f"""
SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) - 1)::INT AS rows_back
FROM ({PRICE_HISTORY}) QUALIFY rows_back < 100"""

PRICE_MINMAX_SCALE = f"""
SELECT *, coalesce((close_price - min_close) / nullif(max_close - min_close, 0), 0) AS scaled,
       close_price AS restored
FROM (
    SELECT *, min(close_price) OVER own AS min_close, max(close_price) OVER own AS max_close
    FROM ({PRICE_HISTORY}) WINDOW own AS (PARTITION BY symbol)
)"""

PRICE_LAG_WINDOWS = f"""
SELECT symbol, trade_date,
       list(close_price) OVER (PARTITION BY symbol ORDER BY trade_date
                               ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS lags,
       close_price AS target
FROM ({PRICE_HISTORY}) QUALIFY len(lags) = 30"""

PRICE_TIME_SPLIT = f"""
SELECT symbol, trade_date, row_no, row_no <= t AS is_train,
       if(n <= 600, row_no > 8 * t // 10 AND row_no <= t, row_no > t) AS is_valid,
       n <= 600 AS used_fallback
FROM (
    SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY trade_date))::INT AS row_no,
           count(*) OVER (PARTITION BY symbol) AS n, 95 * n // 100 AS t
    FROM ({PRICE_HISTORY})
)"""

PRICE_LINEAR_RECURSIVE_FORECAST = f"""
WITH RECURSIVE pairs AS (
    SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous
    FROM ({PRICE_HISTORY}) QUALIFY previous IS NOT NULL
), steps AS (
    SELECT symbol, 0 AS step, max(trade_date) AS forecast_date,
           arg_max(close_price, trade_date) AS yhat, {line("previous", "close_price")}
    FROM pairs GROUP BY symbol HAVING count(*) >= 2
    UNION ALL
    SELECT symbol, step + 1, forecast_date + 1, intercept + slope * yhat, slope, intercept
    FROM steps WHERE step < 10
)
SELECT * FROM steps WHERE step > 0"""
