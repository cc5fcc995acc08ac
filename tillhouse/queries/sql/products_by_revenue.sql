-- with: stored_sales, gold
SELECT produto, categoria, faturamento, quantidade_vendas, ticket_medio
FROM gold
WHERE mart = 'produto'
ORDER BY faturamento DESC, produto, categoria
