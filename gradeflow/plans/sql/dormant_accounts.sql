-- Accounts with no payment row.
SELECT a.account_id, a.name
FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.account_id = a.account_id)
