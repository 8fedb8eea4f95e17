"""DuckDB SQL for the encoded employee features."""

EMPLOYEE_ENCODED_FEATURES = """
SELECT employee_id, coalesce(age, 0) AS age,
       (dense_rank() OVER (ORDER BY coalesce(nullif(department, ''), '0')) - 1)::INT
       AS department_code,
       coalesce(salary, 0) AS salary, coalesce(years_at_company, 0) AS years_at_company,
       coalesce(job_satisfaction, 0) AS job_satisfaction, (attrition = 'Yes')::INT AS attrition_code
FROM employees WHERE attrition IN ('Yes', 'No')"""
