"""The overview of label columns in DuckDB SQL."""

TARGET_TASK_TYPES = """
WITH label_values (target, class_value) AS (
    SELECT 'employees.attrition', attrition FROM employees
    UNION ALL SELECT 'students.passed', passed::VARCHAR FROM students
    UNION ALL SELECT 'quotations.order_success', order_success::VARCHAR FROM quotations
    UNION ALL SELECT 'flowers.species', species::VARCHAR FROM flowers
    UNION ALL SELECT 'phones.tier', tier::VARCHAR FROM phones
    UNION ALL SELECT 'messages.spam_label', spam_label FROM messages
    UNION ALL SELECT 'houses.price', price::VARCHAR FROM houses
)
SELECT target, class_value, count(*) AS n_rows, count(*) OVER (PARTITION BY target) AS n_classes,
       CASE n_classes WHEN 1 THEN 'regression' WHEN 2 THEN 'binary' ELSE 'multiclass' END
       AS task_type
FROM label_values WHERE class_value IS NOT NULL GROUP BY target, class_value"""
