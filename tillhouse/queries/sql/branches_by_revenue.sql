-- with: stored_sales, gold
SELECT filial, faturamento, quantidade_vendas, ticket_medio
FROM gold
WHERE mart = 'filial'
ORDER BY faturamento DESC, filial
