SELECT sum(cents) / 100 AS total_revenue FROM purchases
