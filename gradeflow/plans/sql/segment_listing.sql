-- Engineering employees (exact department string), salary descending then emp_id.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY salary DESC, emp_id) AS BIGINT) AS pos,
       emp_id, first_name, last_name, salary
FROM employees
WHERE department = 'Engineering'
