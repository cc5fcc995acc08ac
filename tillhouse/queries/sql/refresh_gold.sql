-- with: stored_sales, gold
SELECT * FROM gold
