SELECT sale_date, category, sum(cents) / 100 AS total_revenue, count(*) AS total_orders,
       count(DISTINCT user_id) AS unique_buyers, round(avg(cents)) / 100 AS avg_order_value
FROM (
    SELECT * FROM purchases
    UNION ALL BY NAME
    SELECT * FROM arriving_purchases WHERE sale_date BETWEEN '2024-03-25' AND '2024-04-10'
)
GROUP BY ALL
