SELECT c.category, day::DATE AS sale_date, coalesce(total_revenue, 0) AS actual_revenue,
       recent_cents / 100 / 28 AS baseline_revenue
FROM (
    SELECT category, unnest(range(DATE '2024-03-25', DATE '2024-04-08', INTERVAL 1 DAY)) AS day,
           coalesce(sum(cents) FILTER (sale_date >= '2024-02-26'), 0) AS recent_cents
    FROM purchases WHERE sale_date < '2024-03-25' GROUP BY category
) c
LEFT JOIN gold g ON g.category IS NOT DISTINCT FROM c.category AND g.sale_date = day
