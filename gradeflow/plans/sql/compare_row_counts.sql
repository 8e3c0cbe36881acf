-- Rows returned against rows expected, for every executed attempt whose episode resolves to a task.
WITH requests AS (SELECT DISTINCT * FROM episodes),
catalog_size AS (SELECT COUNT(*) AS n FROM repair_tasks),
branched AS (
    SELECT r.*, t.task_id AS named,
           CASE WHEN t.task_id IS NOT NULL THEN 'name'
                WHEN r.seed IS NOT NULL THEN 'seed' ELSE 'rotation' END AS branch
    FROM requests r LEFT JOIN repair_tasks t ON t.task_name = r.task_name
),
turns AS (
    SELECT b.*, ROW_NUMBER() OVER (PARTITION BY session_id, branch ORDER BY requested_at, episode_id) - 1 AS turn
    FROM branched b
),
chosen AS (
    SELECT t.episode_id, t.session_id, t.model, t.branch,
           CASE t.branch WHEN 'name' THEN t.named
                         WHEN 'seed' THEN ((t.seed % c.n) + c.n) % c.n
                         ELSE t.turn % c.n END AS task_id
    FROM turns t, catalog_size c
),
resolved AS (
    SELECT ch.episode_id, ch.session_id, ch.model, CAST(ch.task_id AS BIGINT) AS task_id,
       rt.difficulty, ch.branch
FROM chosen ch JOIN repair_tasks rt ON rt.task_id = ch.task_id
),
attempt_rows AS (SELECT DISTINCT * FROM attempts),
executed AS (
    SELECT a.attempt_id, r.task_id
    FROM attempt_rows a JOIN resolved r ON r.episode_id = a.episode_id
    WHERE a.exec_error IS NULL
),
actual AS (SELECT attempt_id, COUNT(DISTINCT pos) AS n FROM result_cells GROUP BY attempt_id),
expected AS (SELECT task_id, COUNT(DISTINCT pos) AS n FROM golden_cells GROUP BY task_id)
SELECT e.attempt_id, e.task_id, CAST(COALESCE(a.n, 0) AS BIGINT) AS n_actual,
       CAST(COALESCE(x.n, 0) AS BIGINT) AS n_expected, COALESCE(a.n, 0) = COALESCE(x.n, 0) AS same_count
FROM executed e
LEFT JOIN actual a ON a.attempt_id = e.attempt_id
LEFT JOIN expected x ON x.task_id = e.task_id
