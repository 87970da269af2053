SELECT count(DISTINCT category) AS categories FROM gold
