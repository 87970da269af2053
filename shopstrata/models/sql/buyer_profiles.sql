SELECT user_id, (max(max(sale_date)) OVER () - max(sale_date))::INT AS recency_days,
       count(*) AS orders, coalesce(sum(cents), 0) / 100 AS spend
FROM sales WHERE user_id IS NOT NULL GROUP BY user_id
