-- Silver as the sales to sum.
sales AS (SELECT * FROM silver_vendas)
