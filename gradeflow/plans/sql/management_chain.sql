-- Manager ids from the direct manager up to the root, for every employee under a root.
WITH RECURSIVE walk(emp_id, root_id, chain) AS (
    SELECT emp_id, emp_id, CAST([] AS BIGINT[]) FROM employees WHERE manager_id IS NULL
    UNION ALL
    SELECT e.emp_id, w.root_id, list_prepend(e.manager_id, w.chain)
    FROM employees e JOIN walk w ON e.manager_id = w.emp_id
)
SELECT emp_id, root_id, chain FROM walk
