FROM gold
