-- Payment totals per month of 2024.
SELECT substr(created_at, 1, 7) AS year_month, CAST(SUM(CAST(amount AS DECIMAL(30,8))) AS DOUBLE) AS total_revenue,
       CAST(COUNT(*) AS BIGINT) AS n_payments
FROM payments
WHERE substr(created_at, 1, 10) >= '2024-01-01' AND substr(created_at, 1, 10) < '2025-01-01'
GROUP BY 1
ORDER BY 1
