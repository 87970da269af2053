WITH paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM valid_arrivals WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY user_id ORDER BY event_time) AS session_no
    FROM paused
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS orders,
       coalesce(sum(round(amount * 100)) FILTER (event_type = 'purchase'), 0) / 100 AS revenue
FROM numbered GROUP BY user_id, session_no
