SELECT origem, motivo, count(*) AS rejected_sales,
    count(is_stored) AS recovered, count(*) - count(is_stored) AS missing
FROM (
    SELECT DISTINCT origem, motivo,
        regexp_replace(
            split_part(payload_raw, ',', 1),
            '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g'
        ) AS venda_id_origem
    FROM silver_vendas_rejeitadas JOIN bronze_arquivos USING (file_id)
)
LEFT JOIN (SELECT DISTINCT origem, venda_id_origem, true AS is_stored FROM silver_vendas)
    USING (origem, venda_id_origem)
WHERE venda_id_origem <> '' AND motivo <> 'duplicado_no_arquivo'
GROUP BY origem, motivo
