SELECT date_trunc('month', sale_date)::DATE AS sale_month, category, count(*) AS orders,
       min(amount) AS min_amount, quantile_cont(amount, 0.5) AS p50,
       quantile_cont(amount, 0.9) AS p90,
       quantile_cont(amount, 0.99) AS p99, max(amount) AS max_amount
FROM purchases WHERE amount IS NOT NULL GROUP BY ALL
