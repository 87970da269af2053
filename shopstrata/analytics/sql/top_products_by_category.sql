WITH sold AS (
    SELECT date_trunc('month', sale_date)::DATE AS sale_month, category, product_id,
           min(name) AS name,
           coalesce(sum(cents), 0) / 100 AS revenue, count(*) AS orders,
           count(DISTINCT user_id) AS unique_buyers
    FROM purchases WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT sale_month, category,
       row_number() OVER (PARTITION BY sale_month, category ORDER BY revenue DESC, product_id)::INT
           AS sales_rank,
       product_id, name, revenue, orders, unique_buyers
FROM sold QUALIFY sales_rank <= 10
