-- with: stored_sales, gold
SELECT
    (SELECT count(*) FROM bronze_arquivos) AS arquivos,
    (SELECT count(*) FROM (SELECT 1 FROM bronze_arquivos GROUP BY sha256 HAVING count(*) >= 2))
        AS sha256_duplicados,
    quantidade_vendas,
    (SELECT count(*) FROM (SELECT 1 FROM sales GROUP BY origem, venda_id_origem HAVING count(*) >= 2))
        AS vendas_duplicadas,
    (SELECT count(DISTINCT filial) FROM sales) AS filiais,
    faturamento AS faturamento_total,
    ticket_medio,
    (SELECT count(*) FROM silver_vendas_rejeitadas) AS rejeitadas,
    (SELECT count(*) FROM silver_vendas_rejeitadas WHERE motivo = 'duplicado_no_arquivo')
        AS duplicadas_no_arquivo
FROM gold
WHERE mart = 'geral'
