WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT user_id, sale_date, product_id FROM sales)
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       pair_baskets / baskets_a AS confidence_ab, pair_baskets / baskets_b AS confidence_ba,
       pair_baskets * (SELECT count(DISTINCT (user_id, sale_date)) FROM members)
           / (baskets_a * baskets_b) AS lift
FROM members a JOIN members b USING (user_id, sale_date)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING pair_baskets >= 2
