SELECT * FROM current_catalog
