WITH e AS (SELECT DISTINCT * FROM events)
SELECT e.event_id, e.user_id, e.ts, e.event_type, p.event_id AS previous_event_id, p.ts AS previous_ts,
       p.event_type AS previous_type
FROM e LEFT JOIN LATERAL (
  SELECT o.event_id, o.ts, o.event_type FROM e AS o
  WHERE o.user_id = e.user_id AND o.ts < e.ts AND o.event_type <> e.event_type
  ORDER BY o.ts DESC, o.event_id DESC, o.event_type LIMIT 1) AS p ON TRUE
