SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, category, count(*) AS orders,
       coalesce(sum(cents), 0) / 100 AS revenue, max(amount) AS max_amount
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
                  AS window_start
    FROM arriving_purchases
)
GROUP BY window_start, category
