-- with: uploads, parsing
SELECT header,
    coalesce(
        array_to_string(list_filter(fields, lambda field: NOT list_contains(written, field)), ','), ''
    ) AS missing,
    len(list_filter(written, lambda word: list_contains(fields, word)))
        > len(list_intersect(written, fields)) AS repeats_field,
    uploads, first_put_at, last_put_at
FROM (
    SELECT header, string_split(header, ',') AS written,
        ['venda_id_origem', 'data_venda', 'filial', 'produto', 'categoria', 'quantidade',
         'valor_unitario'] AS fields,
        count(*) AS uploads, min(put_at) AS first_put_at, max(put_at) AS last_put_at
    FROM (SELECT delivery_id, array_to_string(cells, ',') AS header FROM split_cells WHERE linha_origem = 1)
    JOIN uploads USING (delivery_id)
    WHERE size_bytes > 0
    GROUP BY header
)
