SELECT DISTINCT product_id, name, category FROM products
WHERE product_id IS NOT NULL AND name IS NOT NULL
