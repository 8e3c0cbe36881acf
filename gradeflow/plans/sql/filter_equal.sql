-- Employees of one exact department string.
SELECT * FROM employees WHERE department = 'Engineering'
