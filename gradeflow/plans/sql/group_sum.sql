-- Units per (region, product).
SELECT region, product_id, CAST(SUM(quantity) AS BIGINT) AS units FROM order_lines GROUP BY region, product_id
