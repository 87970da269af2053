WITH covered AS (
    SELECT d.sale_date, d.category, cents, user_id, d.sale_date - p.sale_date < 7 AS in_week
    FROM gold d JOIN purchases p
      ON d.category IS NOT DISTINCT FROM p.category AND d.sale_date - p.sale_date BETWEEN 0 AND 27
)
SELECT sale_date, category,
       coalesce(sum(cents) FILTER (in_week), 0) / 100 AS revenue_7d,
       count(*) FILTER (in_week) AS orders_7d,
       count(DISTINCT user_id) FILTER (in_week) AS buyers_7d,
       coalesce(sum(cents), 0) / 100 AS revenue_28d,
       count(*) AS orders_28d, count(DISTINCT user_id) AS buyers_28d
FROM covered GROUP BY ALL
