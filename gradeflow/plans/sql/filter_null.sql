-- Employees without a manager.
SELECT * FROM employees WHERE manager_id IS NULL
