-- Three accounts with the largest totals in each month of 2024.
WITH per AS (
    SELECT substr(p.created_at, 1, 7) AS year_month, p.account_id, CAST(SUM(CAST(p.amount AS DECIMAL(30,8))) AS DOUBLE) AS total
    FROM payments p JOIN accounts a ON a.account_id = p.account_id
    WHERE substr(p.created_at, 1, 10) >= '2024-01-01' AND substr(p.created_at, 1, 10) < '2025-01-01'
    GROUP BY 1, 2
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY year_month ORDER BY total DESC, account_id) AS rn
    FROM per
)
SELECT r.year_month, CAST(r.rn AS INT) AS rank, r.account_id, a.name, r.total
FROM ranked r JOIN accounts a ON a.account_id = r.account_id
WHERE rn <= 3
