WITH RECURSIVE both_ways AS (
    SELECT source AS a, target AS b FROM browsing_steps
    UNION ALL
    SELECT target, source FROM browsing_steps
),
links AS (
    SELECT a, b FROM both_ways GROUP BY a, b
    QUALIFY count(*) >= 2 AND 25 * count(*) >= sum(count(*)) OVER (PARTITION BY a)
                          AND 25 * count(*) >= sum(count(*)) OVER (PARTITION BY b)
),
reached (product_id, origin) AS (
    SELECT DISTINCT product_id, product_id FROM product_views
    UNION
    SELECT b, origin FROM reached JOIN links ON product_id = a WHERE origin < b
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY product_id
