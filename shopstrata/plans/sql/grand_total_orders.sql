SELECT sum(total_orders)::BIGINT AS total_orders FROM gold
