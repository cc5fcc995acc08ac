SELECT *,
    (sum(faturamento) OVER (
        PARTITION BY filial ORDER BY data_venda RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW
    ))::DECIMAL(16, 2) AS revenue_7d,
    (sum(faturamento) OVER (
        PARTITION BY filial, date_trunc('month', data_venda) ORDER BY data_venda
    ))::DECIMAL(16, 2) AS revenue_mtd
FROM (
    SELECT filial, data_venda,
        coalesce(sum(valor_total), 0)::DECIMAL(16, 2) AS faturamento,
        count(*) AS quantidade_vendas,
        (sign(faturamento) * coalesce(
            (2 * abs(faturamento * 100)::HUGEINT + count(*)) // nullif(2 * count(*), 0), 0
        )::BIGINT * 0.01)::DECIMAL(14, 2) AS ticket_medio
    FROM silver_vendas
    GROUP BY filial, data_venda
)
