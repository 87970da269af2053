SELECT sale_date, category, unique_buyers FROM gold
