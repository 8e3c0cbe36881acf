-- Year and year-month labels of each payment date.
SELECT payment_id, substr(created_at, 1, 4) AS year, substr(created_at, 1, 7) AS year_month FROM payments
