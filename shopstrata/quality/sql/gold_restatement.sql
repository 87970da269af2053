WITH sides AS (
    SELECT *, 'old' AS side FROM valid_events
    UNION ALL SELECT *, 'new' FROM valid_events ANTI JOIN latest_arrivals USING (event_id)
    UNION ALL SELECT *, 'new' FROM latest_arrivals WHERE event_time IS NOT NULL
),
figures AS (
    SELECT event_time::DATE AS sale_date, category,
           count(*) FILTER (side = 'old') AS old_orders,
           count(*) FILTER (side = 'new') AS new_orders,
           coalesce(sum(round(amount * 100)) FILTER (side = 'old'), 0) AS old_cents,
           coalesce(sum(round(amount * 100)) FILTER (side = 'new'), 0) AS new_cents
    FROM sides LEFT JOIN products USING (product_id) WHERE event_type = 'purchase' GROUP BY ALL
)
SELECT sale_date, category,
       CASE 0 WHEN old_orders THEN 'added' WHEN new_orders THEN 'removed' ELSE 'changed' END
           AS change_kind,
       old_orders, new_orders, old_cents / 100 AS old_revenue, new_cents / 100 AS new_revenue,
       (new_cents - old_cents) / 100 AS revenue_change
FROM figures WHERE old_orders <> new_orders OR old_cents <> new_cents
