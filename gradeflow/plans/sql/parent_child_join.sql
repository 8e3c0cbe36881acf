-- Employees joined to their managers.
SELECT c.emp_id, c.department, m.emp_id AS manager_id, m.department AS manager_department
FROM employees c JOIN employees m ON c.manager_id = m.emp_id
