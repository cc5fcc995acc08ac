-- with: stored_sales, gold
SELECT 1 AS id, faturamento AS faturamento_total, quantidade_vendas, ticket_medio
FROM gold
WHERE mart = 'geral'
