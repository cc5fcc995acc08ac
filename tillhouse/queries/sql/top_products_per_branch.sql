SELECT filial,
    (row_number() OVER (PARTITION BY filial ORDER BY faturamento DESC, produto))::INT AS place,
    produto, faturamento, quantidade_vendas,
    faturamento / nullif(sum(faturamento) OVER (PARTITION BY filial), 0) AS revenue_share
FROM (
    SELECT filial, produto, sum(valor_total)::DECIMAL(16, 2) AS faturamento, count(*) AS quantidade_vendas
    FROM silver_vendas
    GROUP BY filial, produto
)
QUALIFY place <= 10
