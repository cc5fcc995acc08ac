-- with: stored_sales, gold
SELECT filial, faturamento, quantidade_vendas, ticket_medio,
    rank() OVER (ORDER BY faturamento DESC) AS revenue_rank
FROM gold
WHERE mart = 'filial'
