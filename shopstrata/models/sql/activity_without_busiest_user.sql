SELECT event_time::DATE AS event_date, category,
       count(*) FILTER (event_type = 'view') AS view_count, count(DISTINCT user_id) AS active_users
FROM silver WHERE user_id IS DISTINCT FROM (SELECT mode(user_id) FROM raw_events) GROUP BY ALL
