-- Each employee with the names of their direct manager.
SELECT e.emp_id, e.manager_id, m.first_name AS manager_first_name, m.last_name AS manager_last_name
FROM employees e JOIN employees m ON m.emp_id = e.manager_id
