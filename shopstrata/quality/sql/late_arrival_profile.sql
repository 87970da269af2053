WITH arrived AS (
    SELECT arrived_at::DATE AS arrival_date, (arrival_date - event_time::DATE)::INT AS days_late,
           amount,
           event_id IS NOT NULL AND event_time IS NOT NULL AND event_type = 'purchase' AS sold
    FROM event_arrivals
)
SELECT arrival_date, days_late, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY arrival_date) AS day_share,
       count(*) FILTER (sold) AS orders,
       coalesce(sum(round(amount * 100)) FILTER (sold), 0) / 100 AS revenue
FROM arrived GROUP BY arrival_date, days_late
