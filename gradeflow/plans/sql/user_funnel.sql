WITH e AS (SELECT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s1 AS (SELECT user_id, MIN(ts) AS t FROM e WHERE event_type = 'signup' GROUP BY 1),
s2 AS (SELECT user_id, MIN(ts) AS t FROM e JOIN s1 USING (user_id) WHERE event_type = 'view' AND ts > t GROUP BY 1),
s3 AS (SELECT user_id, MIN(ts) AS t FROM e JOIN s2 USING (user_id) WHERE event_type = 'click' AND ts > t GROUP BY 1),
s4 AS (SELECT user_id, MIN(ts) AS t FROM e JOIN s3 USING (user_id) WHERE event_type = 'purchase' AND ts > t GROUP BY 1)
SELECT user_id, 1 AS step, 'signup' AS event_type, t AS reached_at FROM s1
UNION ALL SELECT user_id, 2, 'view', t FROM s2
UNION ALL SELECT user_id, 3, 'click', t FROM s3
UNION ALL SELECT user_id, 4, 'purchase', t FROM s4
