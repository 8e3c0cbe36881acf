-- Employees by department, salary descending, id, with their position.
SELECT emp_id, department, salary,
       CAST(ROW_NUMBER() OVER (ORDER BY department ASC NULLS LAST, salary DESC NULLS LAST, emp_id) AS BIGINT) AS pos
FROM employees
