SELECT category, list(DISTINCT user_id) AS buyers
FROM purchases WHERE category IS NOT NULL AND user_id IS NOT NULL GROUP BY category
