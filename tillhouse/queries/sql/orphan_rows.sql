SELECT 'silver_vendas' AS source_table, venda_sk AS row_id, file_id, linha_origem
FROM silver_vendas ANTI JOIN bronze_arquivos USING (file_id)
UNION ALL
SELECT 'silver_vendas_rejeitadas', id, file_id, linha_origem
FROM silver_vendas_rejeitadas ANTI JOIN bronze_arquivos USING (file_id)
