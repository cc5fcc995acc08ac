SELECT filial, categoria, month_start,
    coalesce(sum(valor_total), 0)::DECIMAL(16, 2) AS faturamento,
    count(*) AS quantidade_vendas,
    (sign(faturamento) * coalesce(
        (2 * abs(faturamento * 100)::HUGEINT + count(*)) // nullif(2 * count(*), 0), 0
    )::BIGINT * 0.01)::DECIMAL(14, 2) AS ticket_medio
FROM (SELECT *, date_trunc('month', data_venda)::DATE AS month_start FROM silver_vendas)
GROUP BY CUBE (filial, categoria, month_start)
