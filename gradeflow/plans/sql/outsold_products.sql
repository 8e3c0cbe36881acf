WITH p AS (
  SELECT p.product_id, p.price, CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS units
  FROM products p LEFT JOIN order_lines l USING (product_id) GROUP BY 1, 2)
SELECT p.product_id, p.price, p.units, COUNT(o.product_id) AS outsold_by
FROM p LEFT JOIN p AS o ON o.price < p.price AND o.units > p.units GROUP BY 1, 2, 3
