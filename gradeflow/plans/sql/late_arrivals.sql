-- Per model and UTC submission day: attempts, those logged over an hour late, longest delay.
WITH a AS (SELECT DISTINCT * FROM attempts)
SELECT model, CAST(timezone('UTC', submitted_at) AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS attempts,
       CAST(COUNT(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(submitted_at) > 3600000000) AS BIGINT) AS late,
       MAX((epoch_us(logged_at) - epoch_us(submitted_at)) / 1e6) AS max_delay_seconds
FROM a
GROUP BY 1, 2
