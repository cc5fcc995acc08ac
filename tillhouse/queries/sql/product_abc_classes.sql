SELECT filial, produto, faturamento, running / total AS cumulative_share,
    CASE
        WHEN running - faturamento < 0.80 * total THEN 'A'
        WHEN running - faturamento < 0.95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT filial, produto, sum(valor_total)::DECIMAL(16, 2) AS faturamento,
        sum(sum(valor_total)) OVER (PARTITION BY filial ORDER BY sum(valor_total) DESC, produto) AS running,
        sum(sum(valor_total)) OVER (PARTITION BY filial) AS total
    FROM silver_vendas
    GROUP BY filial, produto
    HAVING sum(valor_total) > 0
)
