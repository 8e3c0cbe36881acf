-- Payments and totals per year-month of the date text.
SELECT substr(created_at, 1, 7) AS year_month, CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(SUM(CAST(amount AS DECIMAL(30,8))) AS DOUBLE) AS total
FROM payments GROUP BY 1
