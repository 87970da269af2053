SELECT sale_date, category, avg_order_value FROM gold
