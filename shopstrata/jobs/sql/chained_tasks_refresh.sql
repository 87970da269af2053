SELECT times[6]::DATE AS sale_date, category, sum(round(numbers[5] * 100)) / 100 AS total_revenue,
       count(*) AS total_orders, count(DISTINCT texts[2]) AS unique_buyers,
       round(avg(round(numbers[5] * 100))) / 100 AS avg_order_value
FROM event_lines LEFT JOIN loaded_products ON ids[4] = product_id
WHERE is_data AND texts[1] IS NOT NULL AND texts[6] IS NOT NULL AND texts[3] = 'purchase'
GROUP BY ALL
