-- with: stored_sales, gold
SELECT categoria, faturamento, quantidade_vendas, ticket_medio
FROM gold
WHERE mart = 'categoria'
ORDER BY faturamento DESC, categoria
