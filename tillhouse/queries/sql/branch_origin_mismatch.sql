SELECT origem, filial,
    CASE
        WHEN filial = '' THEN 'empty'
        WHEN filial IN (SELECT filial FROM branches) THEN 'other_branch'
        ELSE 'unknown'
    END AS kind,
    count(*) AS quantidade_vendas,
    sum(valor_total)::DECIMAL(16, 2) AS faturamento,
    count(DISTINCT file_id) AS files
FROM silver_vendas
WHERE origem <> filial
GROUP BY origem, filial
