-- The records with a stripped copy of each field.
cleaned AS (
    SELECT *,
        regexp_replace(
            coalesce(
                COLUMNS('^(venda_id_origem|data_venda|filial|produto|categoria|quantidade|valor_unitario)$'),
                ''
            ),
            '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g'
        ) AS "clean_\1",
        array_to_string(
            list_transform(
                [venda_id_origem, data_venda, filial, produto, categoria, quantidade, valor_unitario],
                lambda field: coalesce(field, '')
            ),
            ','
        ) AS payload_raw
    FROM records
)
