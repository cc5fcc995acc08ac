-- The records rejected for their product, split again, as the records to validate.
records AS (
    SELECT id, rejected_at, origem, string_split(payload_raw, ',') AS cells,
        cells[1] AS venda_id_origem, cells[2] AS data_venda, cells[3] AS filial, cells[4] AS produto,
        cells[5] AS categoria, cells[6] AS quantidade, cells[7] AS valor_unitario
    FROM silver_vendas_rejeitadas LEFT JOIN bronze_arquivos USING (file_id)
    WHERE motivo = 'produto_invalido_ou_incompativel'
)
