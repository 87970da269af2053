SELECT date_trunc('month', sale_date)::DATE AS sale_month, category, count(*) AS orders,
       count(*) FILTER (comparable AND amount < price) AS below_list,
       count(*) FILTER (comparable AND amount = price) AS at_list,
       count(*) FILTER (comparable AND amount > price) AS above_list,
       coalesce(sum(cents) FILTER (comparable), 0) / 100 AS paid_total,
       coalesce(sum(round(price * 100)) FILTER (comparable), 0) / 100 AS list_total,
       paid_total / nullif(list_total, 0) AS realization
FROM (SELECT *, amount > 0 AND price > 0 AS comparable FROM purchases) GROUP BY 1, 2
