WITH a AS (SELECT DISTINCT attempt_id, episode_id, submitted_at FROM attempts),
o AS (
  SELECT e.episode_id, e.model, e.requested_at, MAX(a.submitted_at) AS last
  FROM (SELECT DISTINCT episode_id, model, requested_at FROM episodes) e JOIN a USING (episode_id)
  GROUP BY 1, 2, 3 HAVING e.requested_at <= MAX(a.submitted_at))
SELECT a.attempt_id, a.submitted_at, COUNT(o.episode_id) AS open_episodes, COUNT(DISTINCT o.model) AS open_models
FROM a LEFT JOIN o ON a.submitted_at BETWEEN o.requested_at AND o.last GROUP BY 1, 2
