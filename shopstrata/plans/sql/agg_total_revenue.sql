SELECT sale_date, category, total_revenue FROM gold
