-- with: stored_sales, gold
SELECT categoria, faturamento, quantidade_vendas, ticket_medio,
    rank() OVER (ORDER BY faturamento DESC) AS revenue_rank
FROM gold
WHERE mart = 'categoria'
