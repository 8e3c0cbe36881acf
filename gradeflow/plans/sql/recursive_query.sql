-- Depth from the roots by recursion.
WITH RECURSIVE walk(emp_id, depth) AS (
    SELECT emp_id, 0 FROM employees WHERE manager_id IS NULL
    UNION ALL
    SELECT e.emp_id, w.depth + 1 FROM employees e JOIN walk w ON e.manager_id = w.emp_id)
SELECT emp_id, depth FROM walk
