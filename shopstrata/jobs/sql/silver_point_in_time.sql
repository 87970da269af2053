WITH edits AS (
    SELECT * FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT e.product_id, event_id, user_id, event_type, amount, event_time,
       if(change_type <> 'delete', c.name, p.name) AS name,
       if(change_type <> 'delete', c.category, p.category) AS category,
       if(change_type <> 'delete', c.price, p.price) AS price,
       CASE WHEN event_type = 'purchase' THEN amount ELSE 0 END AS revenue
FROM valid_events e
ASOF LEFT JOIN edits c ON e.product_id = c.product_id AND event_time >= changed_at
LEFT JOIN products p ON if(change_id IS NULL, e.product_id, NULL) = p.product_id
