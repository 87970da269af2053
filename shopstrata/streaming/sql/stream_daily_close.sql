SELECT sale_date, category,
       count(*) FILTER (on_time) AS closed_orders,
       coalesce(sum(cents) FILTER (on_time), 0) / 100 AS closed_revenue,
       count(*) FILTER (NOT on_time) AS late_orders,
       coalesce(sum(cents) FILTER (NOT on_time), 0) / 100 AS late_revenue
FROM (SELECT *, arrived_at < sale_date + INTERVAL 26 HOUR AS on_time FROM arriving_purchases)
GROUP BY ALL
