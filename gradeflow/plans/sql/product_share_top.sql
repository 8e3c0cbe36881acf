-- Twenty products on the most order lines, with their share of all lines.
WITH counts AS (
    SELECT product_id, COUNT(*) AS lines FROM order_lines GROUP BY product_id
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (ORDER BY lines DESC, product_id) AS rn FROM counts
)
SELECT CAST(rn AS INT) AS rank, product_id, CAST(lines AS BIGINT) AS lines,
       lines / (SELECT COUNT(*) FROM order_lines) AS share
FROM ranked
WHERE rn <= 20
