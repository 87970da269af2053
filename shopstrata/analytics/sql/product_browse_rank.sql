WITH RECURSIVE nodes AS (
    SELECT product_id,
           (SELECT count(*) FROM browsing_steps WHERE target = product_id) AS steps_in,
           (SELECT count(*) FROM browsing_steps WHERE source = product_id) AS steps_out,
           count(*) OVER () AS n
    FROM (SELECT DISTINCT product_id FROM product_views)
),
scores AS (
    SELECT *, 1 / n AS score, 0 AS iteration FROM nodes
    UNION ALL
    SELECT s.product_id, steps_in, steps_out, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(steps_out = 0, score, 0)) OVER () / n),
           iteration + 1
    FROM scores s
    LEFT JOIN (
        SELECT target, sum(score / steps_out) AS received
        FROM scores JOIN browsing_steps ON product_id = source GROUP BY target
    ) ON s.product_id = target
    WHERE iteration < 20
)
SELECT product_id, steps_in, steps_out, score FROM scores WHERE iteration = 20
