SELECT event_time::DATE AS event_date, count(*) AS row_count,
       coalesce(sum(round(amount * 100)) FILTER (event_type = 'purchase'), 0) / 100 AS revenue
FROM valid_arrivals LEFT JOIN products USING (product_id) GROUP BY ALL
