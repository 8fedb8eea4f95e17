"""The fixed pass-probability formula and its evaluation metrics in DuckDB SQL."""

_PASS_PROBABILITIES = """
SELECT *, CASE WHEN isfinite(study_hours) THEN 1 / (1 + exp(1.5 - 0.6 * study_hours)) END AS chance
FROM students"""

STUDENT_FORMULA_SCORE = f"""
SELECT student_id, chance,
       CASE WHEN chance > 0.5 THEN 'Pass' WHEN chance <= 0.5 THEN 'Fail' END AS prediction
FROM ({_PASS_PROBABILITIES})"""

STUDENT_FORMULA_METRICS = f"""
SELECT count(*) AS n_rows, avg(((chance > 0.5) = (passed = 1))::INT) AS accuracy,
       avg(-ln(least(greatest(if(passed = 1, chance, 1 - chance), 1e-15), 1 - 1e-15))) AS log_loss
FROM ({_PASS_PROBABILITIES}) WHERE chance IS NOT NULL AND passed IN (0, 1)"""
