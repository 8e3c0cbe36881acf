-- Per calendar year: total, payment count and distinct account ids.
SELECT substr(created_at, 1, 4) AS year, CAST(SUM(CAST(amount AS DECIMAL(30,8))) AS DOUBLE) AS total_revenue,
       CAST(COUNT(*) AS BIGINT) AS n_payments, CAST(COUNT(DISTINCT account_id) AS BIGINT) AS n_accounts
FROM payments
GROUP BY 1
