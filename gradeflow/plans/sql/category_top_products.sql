-- Five products with the highest revenue in each category.
WITH per_product AS (
    SELECT p.product_id, p.name, p.category, CAST(CAST(p.price AS DECIMAL(30,8)) * SUM(o.quantity) AS DOUBLE) AS revenue
    FROM order_lines o JOIN products p ON p.product_id = o.product_id
    GROUP BY p.product_id, p.name, p.category, p.price
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS rn
    FROM per_product
)
SELECT category, CAST(rn AS INT) AS rank, product_id, name, revenue
FROM ranked
WHERE rn <= 5
