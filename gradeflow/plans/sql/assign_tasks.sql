-- Each request's task: exact catalog name, else seed mod n, else rotation within the session.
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
)
SELECT ch.episode_id, ch.session_id, ch.model, CAST(ch.task_id AS BIGINT) AS task_id,
       rt.difficulty, ch.branch
FROM chosen ch JOIN repair_tasks rt ON rt.task_id = ch.task_id
