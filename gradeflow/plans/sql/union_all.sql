-- Roots and managed employees, concatenated.
SELECT emp_id, 0 AS level FROM employees WHERE manager_id IS NULL
UNION ALL
SELECT emp_id, 1 AS level FROM employees WHERE manager_id IS NOT NULL
