-- Employees reached from no root: below a missing manager, or on or under a loop.
WITH RECURSIVE reached(emp_id) AS (
    SELECT emp_id FROM employees WHERE manager_id IS NULL
    UNION ALL
    SELECT e.emp_id FROM employees e JOIN reached r ON e.manager_id = r.emp_id
), unreached AS (
    SELECT * FROM employees WHERE emp_id NOT IN (SELECT emp_id FROM reached)
), missing(emp_id) AS (
    SELECT u.emp_id FROM unreached u
    WHERE u.manager_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.emp_id = u.manager_id)
    UNION ALL
    SELECT u.emp_id FROM unreached u JOIN missing m ON u.manager_id = m.emp_id
)
SELECT emp_id,
       CASE WHEN emp_id IN (SELECT emp_id FROM missing) THEN 'missing_manager' ELSE 'cycle' END AS reason
FROM unreached
