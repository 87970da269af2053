WITH days AS (
    SELECT sale_date, category, coalesce(sum(cents), 0)::DOUBLE AS cents FROM purchases GROUP BY ALL
),
compared AS (
    SELECT *, (
        SELECT if(count(*) >= 3, median(p.cents), NULL) FROM days p
        WHERE p.category IS NOT DISTINCT FROM d.category
          AND d.sale_date - p.sale_date IN (7, 14, 21, 28)
    ) AS usual
    FROM days d
)
SELECT sale_date, category, cents / 100 AS revenue, usual / 100 AS baseline,
       CASE WHEN usual IS NULL OR usual <= 0 THEN 'unknown' WHEN cents > 2 * usual THEN 'high'
            WHEN cents < usual / 2 THEN 'low' ELSE 'normal' END AS verdict
FROM compared
