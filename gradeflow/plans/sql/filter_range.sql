-- Payments dated in 2024 (half-open range on the raw text).
SELECT * FROM payments WHERE created_at >= '2024-01-01' AND created_at < '2025-01-01'
