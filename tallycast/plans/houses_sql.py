"""The house price model in DuckDB SQL, solved by Cramer's rule."""

from tallycast.plans.common_sql import r_squared

_PRICED_HOUSES = """
SELECT * FROM houses WHERE size_sqft IS NOT NULL AND bedrooms IS NOT NULL AND price IS NOT NULL"""

_COEFFICIENTS = """
var_pop(size_sqft) AS ss, var_pop(bedrooms) AS bb, covar_pop(size_sqft, bedrooms) AS sb,
covar_pop(size_sqft, price) AS sp, covar_pop(bedrooms, price) AS bp,
CASE WHEN ss * bb - sb * sb > 1e-11 * ss * bb THEN ss * bb - sb * sb END AS determinant,
(sp * bb - bp * sb) / determinant AS coef_size, (bp * ss - sp * sb) / determinant AS coef_bedrooms,
avg(price) - coef_size * avg(size_sqft) - coef_bedrooms * avg(bedrooms) AS intercept"""

_MODEL = f"SELECT {_COEFFICIENTS} FROM ({_PRICED_HOUSES})"
_PREDICTED_PRICE = "(intercept + coef_size * size_sqft + coef_bedrooms * bedrooms)"

HOUSE_PRICE_RUN = f"""
SELECT count(price) AS n_rows, intercept, coef_size, coef_bedrooms,
       avg((price - {_PREDICTED_PRICE}) ** 2) AS mse, {r_squared("price", _PREDICTED_PRICE)} AS r2,
       intercept + 1600 * coef_size + 3 * coef_bedrooms AS new_house_price
FROM ({_MODEL}) LEFT JOIN ({_PRICED_HOUSES}) ON true GROUP BY intercept, coef_size, coef_bedrooms"""

HOUSE_PRICE_SCORING = f"""
SELECT house_id, {_PREDICTED_PRICE} AS predicted_price FROM houses, ({_MODEL}) WHERE price IS NULL"""

HOUSE_CROSS_VALIDATION = f"""
WITH folded AS (
    SELECT *, (ntile(5) OVER (ORDER BY house_id) - 1)::INT AS fold FROM ({_PRICED_HOUSES})
), models AS (
    SELECT held, {_COEFFICIENTS}
    FROM range(5) AS folds (held) JOIN folded ON fold <> held GROUP BY held
)
SELECT fold, count(*) AS n_rows, avg(abs(price - {_PREDICTED_PRICE})) AS mae, avg(mae) OVER () AS cv_mae
FROM folded LEFT JOIN models ON fold = held GROUP BY fold"""
