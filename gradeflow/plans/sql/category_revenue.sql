-- Revenue per category above 5000, largest first.
WITH per_category AS (
    SELECT p.category, CAST(SUM(CAST(p.price AS DECIMAL(30,8)) * o.quantity) AS DOUBLE) AS total_revenue
    FROM order_lines o JOIN products p ON p.product_id = o.product_id
    GROUP BY p.category
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC, category) AS BIGINT) AS pos,
       category, total_revenue
FROM per_category
WHERE total_revenue > 5000
