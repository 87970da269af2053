"""Reports on sales, products, buyers and customer journeys."""
