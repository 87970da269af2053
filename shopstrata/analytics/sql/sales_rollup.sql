SELECT ['month_category', 'month', 'category', 'total'][grouping(sale_month, category) + 1]
           AS grain,
       sale_month, category, sum(cents) / 100 AS total_revenue, count(*) AS total_orders,
       count(DISTINCT user_id) AS unique_buyers, round(avg(cents)) / 100 AS avg_order_value
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS sale_month FROM purchases)
GROUP BY CUBE (sale_month, category) HAVING total_orders > 0
