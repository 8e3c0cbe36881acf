-- Renamed, concatenated, computed and literal columns of employees.
SELECT emp_id AS id, concat_ws(' ', first_name, last_name) AS full_name, salary * 12 AS annual_salary,
       emp_id + 1 AS next_id, 'employee' AS kind
FROM employees
