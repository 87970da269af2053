WITH weeks AS (
    SELECT date_trunc('week', sale_date)::DATE AS week_start, category,
           coalesce(sum(cents), 0) AS cents
    FROM purchases GROUP BY ALL
)
SELECT w.week_start, w.category, w.cents / 100 AS revenue, p.cents / 100 AS previous_revenue,
       if(p.cents > 0, (w.cents - p.cents) / p.cents, NULL) AS growth,
       if(sum(w.cents) OVER same_week > 0, w.cents / sum(w.cents) OVER same_week, NULL)
           AS week_share,
       rank() OVER (PARTITION BY w.week_start ORDER BY w.cents DESC)::INT AS week_rank
FROM weeks w
LEFT JOIN weeks p ON p.week_start = w.week_start - 7 AND p.category IS NOT DISTINCT FROM w.category
WINDOW same_week AS (PARTITION BY w.week_start)
