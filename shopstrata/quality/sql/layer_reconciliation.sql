WITH weighed AS (
    SELECT event_time::DATE AS event_date, event_type = 'purchase' AS bought,
           if(bought, coalesce(round(amount * 100), 0), 0) AS cents,
           event_id IS NULL OR event_time IS NULL AS dropped,
           if(dropped, 0, (SELECT greatest(count(*), 1) FROM products p
                           WHERE p.product_id = e.product_id)) AS copies
    FROM raw_events e
)
SELECT event_date, count(*) AS bronze_rows, count(*) FILTER (dropped) AS dropped_rows,
       sum(greatest(copies - 1, 0))::BIGINT AS added_rows, sum(copies)::BIGINT AS silver_rows,
       sum(cents) / 100 AS bronze_revenue, sum(if(dropped, cents, 0)) / 100 AS dropped_revenue,
       sum(cents * greatest(copies - 1, 0)) / 100 AS added_revenue,
       sum(cents * copies) / 100 AS gold_revenue, sum(if(bought, copies, 0))::BIGINT AS gold_orders
FROM weighed GROUP BY ALL
