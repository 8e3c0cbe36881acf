-- Products whose units sold exceed 100.
SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units FROM order_lines
GROUP BY product_id HAVING SUM(quantity) > 100
