WITH states AS (
    SELECT product_id, NULL::TIMESTAMP AS valid_from,
           {'n': name, 'c': category, 'p': price} AS state
    FROM products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY name, category, price) = 1
    UNION ALL
    SELECT product_id, changed_at,
           if(change_type = 'delete', NULL, {'n': name, 'c': category, 'p': price})
    FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT * FROM states WHERE product_id IS NOT NULL
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
               AS valid_to
    FROM turns
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)::INT
           AS version_no,
       state.n AS name, state.c AS category, state.p AS price, valid_from, valid_to
FROM periods WHERE state IS NOT NULL
