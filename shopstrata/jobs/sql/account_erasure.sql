WITH all_bronze AS (
    SELECT *, event_time::DATE AS event_date,
           if(event_type = 'purchase', round(amount * 100)::BIGINT, NULL) AS cents,
           NOT EXISTS (
               FROM account_reviews r WHERE r.user_id = e.user_id AND verdict = 'bot'
           ) AS stays
    FROM (FROM raw_events UNION ALL BY NAME FROM app_events) e
),
all_silver AS (
    SELECT b.*, category FROM all_bronze b LEFT JOIN products USING (product_id)
    WHERE event_id IS NOT NULL AND event_time IS NOT NULL
),
stored AS (
    SELECT 'bronze' AS layer, event_date, stays, cents, if(stays, cents, NULL) AS cents_left
    FROM all_bronze
    UNION ALL
    SELECT 'silver', event_date, stays, cents, if(stays, cents, NULL) FROM all_silver
    UNION ALL
    SELECT 'gold', event_date, bool_or(stays), sum(cents), sum(cents) FILTER (stays)
    FROM all_silver WHERE event_type = 'purchase' GROUP BY event_date, category
)
SELECT layer, event_date, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
       coalesce(sum(cents), 0) / 100 AS revenue_before,
       coalesce(sum(cents_left), 0) / 100 AS revenue_after
FROM stored GROUP BY ALL
