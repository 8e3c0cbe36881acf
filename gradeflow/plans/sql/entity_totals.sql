-- Accounts whose payment total (0 without payments) exceeds 200, largest first.
WITH totals AS (
    SELECT a.account_id, a.name, COALESCE(CAST(SUM(CAST(p.amount AS DECIMAL(30,8))) AS DOUBLE), 0) AS total_value
    FROM accounts a LEFT JOIN payments p ON p.account_id = a.account_id
    GROUP BY a.account_id, a.name
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_value DESC, account_id) AS BIGINT) AS pos,
       account_id, name, total_value
FROM totals
WHERE total_value > 200
