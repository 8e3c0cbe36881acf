-- Distance of every employee reachable from a root (NULL manager) to that root.
WITH RECURSIVE walk(emp_id, depth) AS (
    SELECT emp_id, 0 FROM employees WHERE manager_id IS NULL
    UNION ALL
    SELECT e.emp_id, w.depth + 1 FROM employees e JOIN walk w ON e.manager_id = w.emp_id
)
SELECT e.emp_id, e.first_name, e.last_name, CAST(w.depth AS INT) AS depth
FROM walk w JOIN employees e ON e.emp_id = w.emp_id
ORDER BY depth, first_name, emp_id
