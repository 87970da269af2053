WITH marked AS (
    SELECT *, CASE WHEN user_id IS NULL THEN 'anonymous'
                   WHEN sale_date = min(sale_date) OVER (PARTITION BY user_id) THEN 'new'
                   ELSE 'returning' END AS kind
    FROM sales
)
SELECT sale_date,
       count(DISTINCT user_id) FILTER (kind = 'new') AS new_buyers,
       count(DISTINCT user_id) FILTER (kind = 'returning') AS returning_buyers,
       coalesce(sum(cents) FILTER (kind = 'new'), 0) / 100 AS new_revenue,
       coalesce(sum(cents) FILTER (kind = 'returning'), 0) / 100 AS returning_revenue,
       coalesce(sum(cents) FILTER (kind = 'anonymous'), 0) / 100 AS anonymous_revenue,
       (SELECT count(DISTINCT user_id) FROM sales s WHERE s.sale_date <= m.sale_date)
           AS buyers_to_date
FROM marked m GROUP BY sale_date
