-- Products numbered within each region by units sold.
WITH totals AS (SELECT region, product_id, SUM(quantity) AS units FROM order_lines GROUP BY region, product_id)
SELECT region, product_id, CAST(units AS BIGINT) AS units,
       CAST(ROW_NUMBER() OVER (PARTITION BY region ORDER BY units DESC, product_id) AS INT) AS rn
FROM totals
