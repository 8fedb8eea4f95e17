"""The patient statistics in DuckDB SQL."""

_FINITE_MEASUREMENTS = """
SELECT record_id, if(isfinite(COLUMNS(* EXCLUDE (record_id))), COLUMNS(* EXCLUDE (record_id)), NULL)
FROM patients"""

PATIENT_DESCRIBE = f"""
SELECT column_name, count(cell) AS n_values, avg(cell) AS mean_value,
       stddev_samp(cell) AS std_value, min(cell) AS min_value, quantile_cont(cell, 0.25) AS p25,
       quantile_cont(cell, 0.5) AS p50, quantile_cont(cell, 0.75) AS p75, max(cell) AS max_value
FROM ({_FINITE_MEASUREMENTS}) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (record_id))))
GROUP BY column_name"""

_STANDARD_SCORES = ", ".join(
    f"""if(min({name}) OVER () = max({name}) OVER (), 0 * {name},
           ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()) AS {name}"""
    for name in ("age", "sex", "bmi", "bp", "s1", "s2", "s3", "s4", "s5", "s6")
)

PATIENT_STANDARD_SCALE = (
    f"SELECT record_id, {_STANDARD_SCORES} FROM ({_FINITE_MEASUREMENTS})"
)

PATIENT_DUPLICATE_COUNT = """
SELECT coalesce(sum(copies), 0)::BIGINT AS n_rows, count(*) AS n_distinct,
       n_rows - n_distinct AS n_duplicates, count(*) FILTER (copies > 1) AS n_repeated
FROM (SELECT * EXCLUDE (record_id), count(*) AS copies FROM patients GROUP BY ALL)"""
