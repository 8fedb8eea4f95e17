"""The quotation queries in DuckDB SQL."""

from tallycast.plans.common_sql import split

_DECIDED_QUOTATIONS = "SELECT * FROM quotations WHERE order_success IN (0, 1)"

QUOTATION_COLUMN_INFO = """
WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM quotations)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, ordinal_position::INT AS column_no,
       replace(lower(data_type), 'varchar', 'string') AS data_type,
       if(data_type IN ('VARCHAR', 'BOOLEAN'), 'categorical', 'numeric') AS kind,
       CASE column_name WHEN 'quote_id' THEN 'id' WHEN 'order_success' THEN 'target'
            ELSE 'feature' END AS column_role,
       count(*) AS n_rows, count(cell) AS n_non_null, count(DISTINCT cell) AS n_distinct
FROM information_schema.columns JOIN cells USING (column_name)
WHERE table_name = 'quotations' GROUP BY column_name, ordinal_position, data_type"""

QUOTATION_RULE_LABEL = """
SELECT quote_id,
       if(quote_value < 50000, 1, 0) + if(company_type IN ('End User', 'Contractor'), 1, 0)
       + if(manufacturer IN ('Brindlewick Forge', 'Ostrelle'), 1, 0) + if(po_amount > 0, 1, 0)
       AS rule_score,
       (rule_score >= 2)::INT AS rule_label
FROM quotations"""

QUOTATION_RULE_CONFUSION = f"""
WITH outcomes AS (
    SELECT quote_id, order_success AS actual, rule_label::BIGINT AS predicted
    FROM quotations JOIN ({QUOTATION_RULE_LABEL}) USING (quote_id) WHERE order_success IS NOT NULL
), classes AS (SELECT actual FROM outcomes UNION SELECT predicted FROM outcomes)
SELECT actual, predicted, count(quote_id) AS n_rows
FROM classes JOIN classes AS other (predicted) ON true LEFT JOIN outcomes USING (actual, predicted)
GROUP BY ALL"""

QUOTATION_STRATIFIED_FOLDS = f"""
SELECT quote_id, order_success,
       (ntile(5) OVER (PARTITION BY order_success ORDER BY quote_id) - 1)::INT AS fold
FROM ({_DECIDED_QUOTATIONS})"""

QUOTATION_PREPROCESS = f"""
WITH marked AS (
    SELECT quotations.*, CASE WHEN is_test THEN 'test' WHEN NOT is_test THEN 'train'
                              ELSE 'open' END AS subset
    FROM quotations LEFT JOIN ({split(_DECIDED_QUOTATIONS, "quote_id")}) USING (quote_id)
), numbers AS (
    SELECT quote_id, subset, unnest([0, 1]) AS feature_index,
           unnest(['quote_value', 'po_amount']) AS feature_name,
           unnest([quote_value, po_amount]) AS number
    FROM marked
), texts AS (
    SELECT quote_id, subset, unnest([0, 1, 2, 3]) AS place,
           unnest(['company_type_' || company_type, 'product_category_' || product_category,
                   'made_in_' || made_in, 'manufacturer_' || manufacturer]) AS feature_name
    FROM marked
), indicators AS (
    SELECT feature_name, 1 + row_number() OVER (ORDER BY place, feature_name) AS feature_index
    FROM texts WHERE subset = 'train' AND feature_name IS NOT NULL GROUP BY place, feature_name
)
SELECT quote_id, feature_index, feature_name,
       coalesce((number - avg(number) FILTER (subset = 'train') OVER own)
                / nullif(stddev_pop(number) FILTER (subset = 'train') OVER own, 0), 0)
       AS feature_value,
       subset
FROM numbers WINDOW own AS (PARTITION BY feature_index)
UNION ALL
SELECT quote_id, feature_index::INT, feature_name, 1, subset
FROM texts JOIN indicators USING (feature_name)"""
