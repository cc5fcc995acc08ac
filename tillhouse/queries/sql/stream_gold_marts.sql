SELECT filial, categoria,
    coalesce(sum(valor_total), 0)::DECIMAL(16, 2) AS faturamento,
    count(*) AS quantidade_vendas,
    (sign(faturamento) * coalesce(
        (2 * abs(faturamento * 100)::HUGEINT + count(*)) // nullif(2 * count(*), 0), 0
    )::BIGINT * 0.01)::DECIMAL(14, 2) AS ticket_medio,
    max(ingested_at) AS last_ingested_at
FROM silver_vendas
GROUP BY filial, categoria
