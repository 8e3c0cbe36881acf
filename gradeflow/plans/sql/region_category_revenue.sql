-- Revenue and units per (region, category), per region and overall.
SELECT o.region, p.category, CAST(SUM(CAST(p.price AS DECIMAL(30,8)) * o.quantity) AS DOUBLE) AS revenue,
       CAST(SUM(o.quantity) AS BIGINT) AS units
FROM order_lines o JOIN products p ON p.product_id = o.product_id
GROUP BY ROLLUP (o.region, p.category)
