-- The best-selling product of each region.
WITH totals AS (SELECT region, product_id, SUM(quantity) AS units FROM order_lines GROUP BY region, product_id),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY units DESC, product_id) AS rn FROM totals)
SELECT region, product_id, CAST(units AS BIGINT) AS units, CAST(rn AS INT) AS rn FROM ranked WHERE rn = 1
