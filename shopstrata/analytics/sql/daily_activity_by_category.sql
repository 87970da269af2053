SELECT event_time::DATE AS event_date, category,
       count(*) FILTER (event_type = 'search') AS search_count,
       count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'cart') AS cart_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       count(*) - search_count - view_count - cart_count - purchase_count AS other_count,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS unique_buyers,
       unique_buyers / nullif(active_users, 0) AS buyer_rate
FROM silver GROUP BY 1, 2
