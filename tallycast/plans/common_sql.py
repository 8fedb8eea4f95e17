"""SQL fragments shared by the DuckDB queries."""

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def split(query: str, id_column: str, test_tenths: int = 2, seed: int = 42) -> str:
    """Return SQL that adds ``is_test`` to ``query``, true for the fraction of rows with the lowest digests."""
    return f"""
    SELECT *, row_number() OVER (ORDER BY md5('{seed}:' || {id_column}))
              <= ({test_tenths} * count(*) OVER () + 9) // 10 AS is_test
    FROM ({query})"""


def line(x: str, y: str) -> str:
    """Return SQL aggregates for the regression ``slope`` and ``intercept``. The slope is 0 if x is constant."""
    return f"""
    CASE WHEN min({x}) = max({x}) THEN 0 ELSE regr_slope({y}, {x}) END AS slope,
    CASE WHEN min({x}) = max({x}) THEN avg({y}) ELSE regr_intercept({y}, {x}) END AS intercept"""


def r_squared(actual: str, predicted: str) -> str:
    mse = f"avg(({actual} - {predicted}) ** 2)"
    return f"""
    CASE WHEN min({actual}) = max({actual}) THEN ({mse} = 0)::DOUBLE
         ELSE 1 - {mse} / var_pop({actual}) END"""


def class_scores(classes_table: str, predictions_table: str) -> str:
    """Return SQL for a classification report with per-class metrics and their averages.

    Reads ``class_name`` from ``classes_table``, and ``actual`` and ``predicted`` from ``predictions_table``.
    """
    return f"""
    WITH tally AS (
        SELECT class_name,
               count(*) FILTER (actual = class_name) AS support,
               count(*) FILTER (predicted = class_name) AS called,
               count(*) FILTER (actual = class_name AND predicted = class_name) AS hits
        FROM {classes_table}, {predictions_table} GROUP BY class_name
    ), scores AS (
        SELECT class_name, support,
               coalesce(hits / nullif(called, 0), 0) AS precision_score,
               coalesce(hits / nullif(support, 0), 0) AS recall_score,
               coalesce(2 * precision_score * recall_score
                        / nullif(precision_score + recall_score, 0), 0) AS f1_score
        FROM tally
    ), lines AS (
        SELECT * FROM scores
        UNION ALL
        SELECT 'macro avg', sum(support)::BIGINT,
               avg(precision_score), avg(recall_score), avg(f1_score)
        FROM scores HAVING count(*) > 0
        UNION ALL
        SELECT 'weighted avg', sum(support)::BIGINT, weighted_avg(precision_score, support),
               weighted_avg(recall_score, support), weighted_avg(f1_score, support)
        FROM scores HAVING count(*) > 0
    )
    SELECT *, (SELECT avg((actual = predicted)::INT) FROM {predictions_table}) AS accuracy FROM lines"""
