-- Each record validated on its own. Prices are read to 15 decimals.
flagged AS (
    SELECT *,
        replace(clean_valor_unitario, '_', '') AS number,
        clean_venda_id_origem = '' AS bad_id,
        NOT regexp_full_match(clean_data_venda, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            OR clean_data_venda LIKE '0000%'
            OR try_cast(clean_data_venda AS DATE) IS NULL AS bad_date,
        NOT regexp_full_match(clean_quantidade, '\+?[0-9]+(_[0-9]+)*')
            OR NOT regexp_matches(clean_quantidade, '[1-9]') AS bad_quantity,
        NOT regexp_full_match(lower(number), '\+?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)')
            OR NOT regexp_matches(lower(number), '^[^e]*[1-9]|inf') AS bad_price,
        NOT EXISTS (
            SELECT 1 FROM product_catalog c
            WHERE c.produto = clean_produto AND c.categoria = clean_categoria
        ) AS bad_product,
        CASE
            WHEN bad_id THEN 'venda_id_origem_ausente'
            WHEN bad_date THEN 'data_venda_invalida'
            WHEN bad_quantity THEN 'quantidade_invalida'
            WHEN bad_price THEN 'valor_unitario_invalido'
        END AS field_reason
    FROM cleaned
),
scaled AS (
    SELECT *,
        coalesce(field_reason, if(bad_product, 'produto_invalido_ou_incompativel', NULL)) AS reason,
        if(reason IS NULL, try_cast(replace(clean_quantidade, '_', '') AS INT), NULL) AS units,
        if(reason IS NULL, replace(try_cast(number AS DECIMAL(25, 15))::VARCHAR, '.', '')::HUGEINT, NULL) AS exact,
        10_000_000_000_000 AS cent,
        units * exact // cent AS floor_cents,
        units * exact % cent * 2 AS twice_rest
    FROM flagged
),
checked AS (
    SELECT *,
        try_cast(((2 * exact + cent) // (2 * cent))::DECIMAL(30, 0) * 0.01 AS DECIMAL(12, 2)) AS price,
        try_cast(
            (floor_cents + (twice_rest > cent OR twice_rest = cent AND floor_cents % 2 = 1)::INT)
                ::DECIMAL(30, 0) * 0.01 AS DECIMAL(14, 2)
        ) AS total,
        CASE
            WHEN reason IS NOT NULL THEN NULL
            WHEN units IS NULL THEN 'quantity_overflow'
            WHEN price IS NULL THEN 'price_overflow'
            WHEN total IS NULL THEN 'total_overflow'
            WHEN price = 0 THEN 'price_zero'
            WHEN total <> units * price::DECIMAL(24, 2) THEN 'total_mismatch'
        END AS broken_limit,
        CASE reason
            WHEN 'data_venda_invalida' THEN data_venda
            WHEN 'quantidade_invalida' THEN quantidade
            WHEN 'valor_unitario_invalido' THEN valor_unitario
            WHEN 'produto_invalido_ou_incompativel' THEN clean_produto || '/' || clean_categoria
        END AS detail
    FROM scaled
)
