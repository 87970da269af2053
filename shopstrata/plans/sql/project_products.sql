SELECT product_id, name, category, price FROM products
