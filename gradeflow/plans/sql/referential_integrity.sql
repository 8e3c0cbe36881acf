-- Dangling references for each link between the tables.
WITH links AS (
    SELECT 'payments.account_id -> accounts.account_id' AS link, c.account_id AS ref,
           EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = c.account_id) AS hit
    FROM payments c WHERE c.account_id IS NOT NULL
    UNION ALL
    SELECT 'order_lines.product_id -> products.product_id', c.product_id,
           EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
    FROM order_lines c WHERE c.product_id IS NOT NULL
    UNION ALL
    SELECT 'employees.manager_id -> employees.emp_id', c.manager_id,
           EXISTS (SELECT 1 FROM employees p WHERE p.emp_id = c.manager_id)
    FROM employees c WHERE c.manager_id IS NOT NULL
    UNION ALL
    SELECT 'golden_cells.task_id -> repair_tasks.task_id', c.task_id,
           EXISTS (SELECT 1 FROM repair_tasks p WHERE p.task_id = c.task_id)
    FROM golden_cells c WHERE c.task_id IS NOT NULL
    UNION ALL
    SELECT 'attempts.episode_id -> episodes.episode_id', c.episode_id,
           EXISTS (SELECT 1 FROM episodes p WHERE p.episode_id = c.episode_id)
    FROM attempts c WHERE c.episode_id IS NOT NULL
    UNION ALL
    SELECT 'result_cells.attempt_id -> attempts.attempt_id', c.attempt_id,
           EXISTS (SELECT 1 FROM attempts p WHERE p.attempt_id = c.attempt_id)
    FROM result_cells c WHERE c.attempt_id IS NOT NULL
)
SELECT link, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE NOT hit) AS BIGINT) AS dangling_rows,
       CAST(COUNT(DISTINCT ref) FILTER (WHERE NOT hit) AS BIGINT) AS dangling_keys
FROM links
GROUP BY link
