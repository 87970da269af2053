SELECT grain, period_start, if(grain = 'total', NULL, p.category) AS category,
       count(*) AS orders, count(DISTINCT user_id) AS buyers
FROM (
    SELECT *, unnest(['day_category', 'month_category', 'category', 'total']) AS grain,
           unnest([sale_date, date_trunc('month', sale_date)::DATE]) AS period_start
    FROM purchases
) p
GROUP BY 1, 2, 3
