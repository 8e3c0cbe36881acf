-- Best-selling product (units) per region, lower product id on ties: the top item per group.
WITH totals AS (
    SELECT o.region, o.product_id, SUM(o.quantity) AS total_qty
    FROM order_lines o JOIN products p ON p.product_id = o.product_id
    GROUP BY o.region, o.product_id
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY total_qty DESC, product_id) AS rn
    FROM totals
)
SELECT r.region, r.product_id, p.name AS product_name, CAST(r.total_qty AS BIGINT) AS total_qty
FROM ranked r JOIN products p ON p.product_id = r.product_id
WHERE rn = 1
ORDER BY r.region
