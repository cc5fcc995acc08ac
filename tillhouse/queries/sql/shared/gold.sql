-- The four Gold tables. The ticket is computed in whole cents, as DuckDB divides in doubles.
gold AS (
    SELECT
        CASE grouping(filial, categoria, produto)
            WHEN 7 THEN 'geral' WHEN 3 THEN 'filial' WHEN 5 THEN 'categoria' ELSE 'produto'
        END AS mart,
        filial, categoria, produto,
        coalesce(sum(valor_total), 0)::DECIMAL(16, 2) AS faturamento,
        count(*) AS quantidade_vendas,
        (sign(faturamento) * coalesce(
            (2 * abs(faturamento * 100)::HUGEINT + count(*)) // nullif(2 * count(*), 0), 0
        )::BIGINT * 0.01)::DECIMAL(14, 2) AS ticket_medio
    FROM sales
    GROUP BY GROUPING SETS ((), (filial), (categoria), (produto, categoria))
)
