-- with: reread_files, parsing, reread_records, cleaning, any_product, rules
WITH stored AS (
    SELECT file_id, linha_origem, count(*) AS n, any_value(sale) AS sale, any_value(payload) AS payload
    FROM (
        SELECT file_id, linha_origem, NULL AS payload,
            row(venda_id_origem, data_venda, filial, produto, categoria, quantidade, valor_unitario,
                valor_total) AS sale
        FROM silver_vendas
        UNION ALL
        SELECT file_id, linha_origem, payload_raw, NULL FROM silver_vendas_rejeitadas
    )
    GROUP BY ALL
),
findings AS (
    SELECT file_id, n,
        CASE
            WHEN payload_raw IS NULL THEN 'unsourced'
            WHEN n > 1 THEN 'repeated'
            WHEN payload = payload_raw OR reason IS NULL AND sale IS NOT DISTINCT FROM row(
                clean_venda_id_origem, try_cast(clean_data_venda AS DATE), clean_filial,
                clean_produto, clean_categoria, units, price, total
            ) THEN 'confirmed'
            WHEN n = 1 THEN 'altered'
            WHEN EXISTS (
                FROM silver_vendas s
                WHERE s.origem = checked.origem AND s.venda_id_origem = clean_venda_id_origem
            ) THEN 'deduplicated'
            ELSE 'lost'
        END AS finding
    FROM checked FULL JOIN stored USING (file_id, linha_origem)
)
SELECT file_id, counts.* EXCLUDE (delivery_id)
FROM bronze_arquivos LEFT JOIN (
    SELECT delivery_id,
        count(*) FILTER (finding <> 'unsourced') AS records,
        count(*) FILTER (finding = 'confirmed') AS confirmed,
        count(*) FILTER (finding = 'altered') AS altered,
        count(*) FILTER (finding = 'repeated') AS repeated,
        count(*) FILTER (finding = 'deduplicated') AS deduplicated,
        count(*) FILTER (finding = 'lost') AS lost,
        coalesce(sum(n) FILTER (finding = 'unsourced'), 0)::BIGINT AS unsourced
    FROM uploads LEFT JOIN findings ON file_id = delivery_id GROUP BY ALL
) counts ON file_id = delivery_id
WHERE status = 'concluido'
