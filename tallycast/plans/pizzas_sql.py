"""The pizza price regressions in DuckDB SQL."""

from tallycast.plans.common_sql import line

_PRICED_PIZZAS = "SELECT * FROM pizzas WHERE diameter IS NOT NULL AND price IS NOT NULL"

PIZZA_PRICE_RUN = f"""
SELECT diameter, count(price) AS n_rows, avg(price) AS mean_price,
       intercept + slope * diameter AS predicted_price, slope, intercept
FROM (SELECT diameter, price FROM ({_PRICED_PIZZAS}) UNION ALL SELECT 20, NULL),
     (SELECT {line("diameter", "price")} FROM ({_PRICED_PIZZAS}) HAVING count(*) > 0)
GROUP BY diameter, slope, intercept"""

PIZZA_SHOP_REGRESSIONS = f"""
SELECT shop_id, n_rows, if(abs(slope) < 1e-9, 0, slope) AS slope,
       if(abs(intercept) < 1e-9, 0, intercept) AS intercept,
       if(abs(intercept + 20 * slope) < 1e-9, 0, intercept + 20 * slope) AS price_at_20
FROM (
    SELECT shop_id, count(*) AS n_rows, {line("diameter", "price")}
    FROM ({_PRICED_PIZZAS}) GROUP BY shop_id
)"""
