SELECT sale_date, category, total_orders FROM gold
