-- The uploads' lines and fields. The leading comma keeps an empty first line and empty fields.
split_lines AS (
    SELECT delivery_id, unnest(found) AS line, generate_subscripts(found, 1)::INT AS linha_origem
    FROM (
        SELECT delivery_id,
            list_filter(
                regexp_extract_all(
                    ',' || text,
                    '(?:"(?:[^"]|"")*"?)?[^,\r\n]*(?:,(?:"(?:[^"]|"")*"?)?[^,\r\n]*)*'
                ),
                lambda line: line <> ''
            ) AS found
        FROM uploads
    )
),
split_cells AS (
    SELECT *,
        list_transform(
            regexp_extract_all(
                if(linha_origem = 1, line, ',' || line), ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1
            ),
            lambda cell: replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(cell, '^"(?:[^"]|"")*"?', '')
        ) AS cells
    FROM split_lines
),
parsed AS (
    SELECT delivery_id, linha_origem,
        fields[1] AS venda_id_origem, fields[2] AS data_venda, fields[3] AS filial,
        fields[4] AS produto, fields[5] AS categoria, fields[6] AS quantidade,
        fields[7] AS valor_unitario
    FROM (
        SELECT delivery_id, body.linha_origem,
            list_transform(
                ['venda_id_origem', 'data_venda', 'filial', 'produto', 'categoria', 'quantidade',
                 'valor_unitario'],
                lambda field: body.cells[
                    len(head.cells) + 1 - list_position(list_reverse(head.cells), field)
                ]
            ) AS fields
        FROM split_cells body JOIN split_cells head USING (delivery_id)
        WHERE head.linha_origem = 1 AND body.linha_origem > 1
    )
)
