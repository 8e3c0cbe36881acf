-- Reports below each employee under a root, and the salary total of the subtree.
WITH RECURSIVE walk(emp_id, chain) AS (
    SELECT emp_id, CAST([] AS BIGINT[]) FROM employees WHERE manager_id IS NULL
    UNION ALL
    SELECT e.emp_id, list_prepend(e.manager_id, w.chain)
    FROM employees e JOIN walk w ON e.manager_id = w.emp_id
), ups AS (
    SELECT unnest(w.chain) AS ancestor, e.salary
    FROM walk w JOIN employees e ON e.emp_id = w.emp_id
)
SELECT w.emp_id, CAST(COUNT(u.ancestor) AS BIGINT) AS reports,
       e.salary + COALESCE(SUM(u.salary), 0) AS subtree_salary
FROM walk w
JOIN employees e ON e.emp_id = w.emp_id
LEFT JOIN ups u ON u.ancestor = w.emp_id
GROUP BY w.emp_id, e.salary
