SELECT count(*) AS gold_rows, (SELECT sum(cents) / 100 FROM purchases) AS total_revenue,
       sum(total_orders)::BIGINT AS total_orders, count(DISTINCT category) AS categories
FROM gold
