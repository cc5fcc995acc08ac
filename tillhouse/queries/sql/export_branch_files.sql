WITH lines AS (
    SELECT origem, data_venda, venda_sk,
        array_to_string(
            list_transform(
                [venda_id_origem, data_venda::VARCHAR, filial, produto, categoria,
                 quantidade::VARCHAR, valor_unitario::VARCHAR],
                lambda field: if(
                    regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', field
                )
            ),
            ','
        ) || chr(10) AS line
    FROM silver_vendas
),
files AS (
    SELECT origem, data_venda, count(*) AS records,
        'venda_id_origem,data_venda,filial,produto,categoria,quantidade,valor_unitario' || chr(10)
            || string_agg(line, '' ORDER BY venda_sk) AS text
    FROM lines
    GROUP BY origem, data_venda
)
SELECT origem, data_venda,
    'VENDAS_' || origem || '_' || strftime(data_venda, '%Y%m%d') || '_001.csv' AS file_name,
    records, strlen(text) AS size_bytes, sha256(text) AS sha256
FROM files
