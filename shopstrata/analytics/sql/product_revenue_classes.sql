WITH totals AS (
    SELECT product_id, count(event_id) AS orders, coalesce(sum(cents), 0) AS cents
    FROM (SELECT product_id FROM products UNION SELECT product_id FROM sales)
    LEFT JOIN sales USING (product_id)
    WHERE product_id IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT product_id, orders, cents / 100 AS revenue, row_number() OVER best_first AS sales_rank,
           if(cents > 0, sum(cents) OVER best_first / sum(greatest(cents, 0)) OVER (), NULL)
               AS cumulative_share
    FROM totals WINDOW best_first AS (ORDER BY cents DESC, product_id)
)
SELECT *, CASE WHEN cumulative_share <= 0.8 THEN 'A' WHEN cumulative_share <= 0.95 THEN 'B'
               WHEN orders = 0 THEN 'unsold' ELSE 'C' END AS revenue_class
FROM ranked
