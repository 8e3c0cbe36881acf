-- Order lines matched to their product.
SELECT o.product_id, o.line_id, o.region, o.quantity, p.category, p.price
FROM order_lines o JOIN products p ON p.product_id = o.product_id
