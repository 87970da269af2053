WITH bought AS (
    SELECT user_id, cents, date_trunc('week', sale_date)::DATE AS sale_week,
           date_trunc('week', min(sale_date) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM sales WHERE user_id IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM bought GROUP BY ALL)
SELECT cohort_week, ((sale_week - cohort_week) // 7)::INT AS week_number, cohort_size,
       count(DISTINCT user_id) AS active_buyers, active_buyers / cohort_size AS retention,
       coalesce(sum(cents), 0) / 100 AS revenue
FROM bought JOIN cohorts USING (cohort_week) GROUP BY 1, 2, 3
