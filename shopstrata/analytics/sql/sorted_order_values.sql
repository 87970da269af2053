SELECT category, list(amount ORDER BY amount) AS amounts
FROM purchases WHERE amount IS NOT NULL GROUP BY category
