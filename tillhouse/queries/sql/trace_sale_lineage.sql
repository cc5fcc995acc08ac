SELECT venda_sk, s.origem, venda_id_origem, file_id, linha_origem,
    original_name, sha256, bronze_uri, flow_run_id
FROM silver_vendas s LEFT JOIN bronze_arquivos USING (file_id)
