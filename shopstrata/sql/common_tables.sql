-- Named subqueries that the statement of any query may use.
WITH valid_events AS (
    SELECT * FROM raw_events WHERE event_id IS NOT NULL AND event_time IS NOT NULL
),
silver AS (
    SELECT e.product_id, event_id, user_id, event_type, amount, event_time, name, category, price,
           CASE WHEN event_type = 'purchase' THEN amount ELSE 0 END AS revenue
    FROM valid_events e LEFT JOIN products p ON e.product_id = p.product_id
),
-- Purchases as bronze has them, and as silver has them after the catalog join.
sales AS (
    SELECT *, event_time::DATE AS sale_date, round(amount * 100)::BIGINT AS cents
    FROM valid_events WHERE event_type = 'purchase'
),
purchases AS (
    SELECT s.*, name, category, price FROM sales s LEFT JOIN products USING (product_id)
),
gold AS (
    SELECT sale_date, category, sum(cents) / 100 AS total_revenue, count(*) AS total_orders,
           count(DISTINCT user_id) AS unique_buyers, round(avg(cents)) / 100 AS avg_order_value
    FROM purchases GROUP BY ALL
),
valid_arrivals AS (
    SELECT * FROM event_arrivals WHERE event_id IS NOT NULL AND event_time IS NOT NULL
),
arriving_purchases AS (
    SELECT a.*, event_time::DATE AS sale_date, round(amount * 100)::BIGINT AS cents, category
    FROM valid_arrivals a LEFT JOIN products USING (product_id) WHERE event_type = 'purchase'
),
latest_arrivals AS (
    SELECT * EXCLUDE (arrival_id, arrived_at) FROM event_arrivals WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at DESC, arrival_id DESC) = 1
),
latest_changes AS (
    SELECT * FROM product_changes WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
),
current_catalog AS (
    SELECT * FROM products ANTI JOIN latest_changes USING (product_id)
    UNION ALL
    SELECT product_id, name, category, price FROM latest_changes WHERE change_type <> 'delete'
),
checked AS (
    SELECT *, coalesce(if(comparison = '==', actual = expected, actual >= expected), false)
               AS passed
    FROM (
        SELECT check_id, check_label,
               CASE metric
                   WHEN 'bronze_events' THEN (SELECT count(*) FROM raw_events)
                   WHEN 'bronze_products' THEN (SELECT count(*) FROM products)
                   WHEN 'silver_rows' THEN (SELECT count(*) FROM silver)
                   WHEN 'gold_rows' THEN (SELECT count(*) FROM gold)
                   WHEN 'undated_rows' THEN (SELECT count(*) FROM gold WHERE sale_date IS NULL)
                   WHEN 'total_revenue' THEN (SELECT sum(cents) / 100 FROM purchases)
                   WHEN 'total_orders' THEN (SELECT sum(total_orders) FROM gold)
                   WHEN 'categories' THEN (SELECT count(DISTINCT category) FROM gold)
               END::DOUBLE AS actual,
               comparison, expected
        FROM data_checks
    )
),
product_views AS (
    SELECT * FROM valid_events
    WHERE event_type = 'view' AND user_id IS NOT NULL AND product_id IS NOT NULL
),
browsing_steps AS (
    SELECT lag(product_id) OVER in_order AS source, product_id AS target FROM product_views
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, event_id, product_id)
    QUALIFY source <> target AND event_time - lag(event_time) OVER in_order <= INTERVAL 30 MINUTE
),
-- Every CSV line with its unquoted fields, and those fields read as each type where they fit it.
csv_lines AS (
    SELECT *,
           line_no > 1 AND trim(line_text, ' ') <> '' AS is_data,
           [nullif(f, '') FOR f IN fields] AS texts,
           [if(f SIMILAR TO '[+-]?\d+', try_cast(f AS BIGINT), NULL) FOR f IN fields] AS ids,
           [if(f SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', try_cast(f AS DOUBLE), NULL)
            FOR f IN fields] AS numbers,
           [if(f SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d',
               try_cast(f AS TIMESTAMP), NULL) FOR f IN fields] AS times
    FROM (
        SELECT *, [
            if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
        FROM (
            SELECT 'events' AS dataset, * FROM event_csv_lines
            UNION ALL
            SELECT 'products', * FROM product_csv_lines
        )
    )
),
event_lines AS (
    SELECT l.*, h.line_text AS header, [lower(trim(f, ' ')) FOR f IN h.fields] AS names,
           names = ['event_id', 'user_id', 'event_type', 'product_id', 'amount', 'event_time']
               AS header_ok
    FROM csv_lines l JOIN csv_lines h USING (dataset, file_name)
    WHERE l.dataset = 'events' AND h.line_no = 1
),
loaded_events AS (
    SELECT file_name, ids[1] AS event_id, ids[2] AS user_id, texts[3] AS event_type,
           ids[4] AS product_id, numbers[5] AS amount, times[6] AS event_time
    FROM csv_lines WHERE dataset = 'events' AND is_data
),
loaded_products AS (
    SELECT ids[1] AS product_id, texts[2] AS name, texts[3] AS category, numbers[4] AS price
    FROM csv_lines WHERE dataset = 'products' AND is_data
)
