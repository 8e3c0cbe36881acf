-- Monthly payment totals of 2024 with the running total since January.
WITH months AS (
    SELECT substr(created_at, 1, 7) AS year_month, CAST(SUM(CAST(amount AS DECIMAL(30,8))) AS DOUBLE) AS total_revenue
    FROM payments
    WHERE substr(created_at, 1, 10) >= '2024-01-01' AND substr(created_at, 1, 10) < '2025-01-01'
    GROUP BY 1
)
SELECT year_month, total_revenue,
       SUM(total_revenue) OVER (ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS running_revenue
FROM months
