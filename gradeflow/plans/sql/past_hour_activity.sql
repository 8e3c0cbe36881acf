WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT event_id, user_id, ts, COUNT(*) OVER w AS n_events,
       COUNT(*) FILTER (WHERE event_type = 'error') OVER w AS n_errors
FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
