WITH buyers AS (
    SELECT user_id, (max(max(sale_date)) OVER () - max(sale_date))::INT AS recency_days,
           count(*) AS orders, coalesce(sum(cents), 0) / 100 AS spend
    FROM sales WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
