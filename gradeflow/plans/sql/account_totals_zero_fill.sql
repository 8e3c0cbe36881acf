-- Payment total and count for every account, 0 without payments.
SELECT a.account_id, a.name, COALESCE(CAST(SUM(CAST(p.amount AS DECIMAL(30,8))) AS DOUBLE), 0) AS total_value,
       CAST(COUNT(p.payment_id) AS BIGINT) AS n_payments
FROM accounts a LEFT JOIN payments p ON p.account_id = a.account_id
GROUP BY a.account_id, a.name
