-- Revenue (price x quantity) per category.
SELECT p.category, CAST(SUM(CAST(p.price AS DECIMAL(30,8)) * o.quantity) AS DOUBLE) AS revenue
FROM order_lines o JOIN products p ON p.product_id = o.product_id
GROUP BY p.category
