-- Three best-paid employees per department string.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY department ORDER BY salary DESC, emp_id) AS rn
    FROM employees
)
SELECT department, CAST(rn AS INT) AS rank, emp_id, first_name, last_name, salary
FROM ranked
WHERE rn <= 3
