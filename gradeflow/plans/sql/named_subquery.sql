-- Units and lines per region through a named subquery.
WITH per_region AS (
    SELECT region, SUM(quantity) AS units, COUNT(*) AS lines FROM order_lines GROUP BY region)
SELECT region, CAST(units AS BIGINT) AS units, CAST(lines AS BIGINT) AS lines FROM per_region WHERE units > 0
