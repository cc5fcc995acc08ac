-- The records validated within their files, and what the files that can load offer for storing.
classified AS (
    SELECT *,
        if(repeated, 'duplicado_no_arquivo', reason) AS motivo,
        if(repeated, clean_venda_id_origem, detail) AS detalhe,
        if(repeated, NULL, broken_limit) AS violation
    FROM (
        SELECT *,
            reason IS NULL AND row_number() OVER (
                PARTITION BY file_id, origem, clean_venda_id_origem, reason ORDER BY linha_origem
            ) > 1 AS repeated
        FROM checked
    )
),
counters AS (
    SELECT file_id,
        count(*) AS linhas_total,
        count(*) - count(motivo) AS linhas_validas,
        count(motivo) AS linhas_rejeitadas,
        count(violation) > 0 AS blocked
    FROM classified
    GROUP BY file_id
),
candidates AS (
    SELECT origem, clean_venda_id_origem AS venda_id_origem, file_id, linha_origem,
        clean_filial AS filial, clean_categoria AS categoria, clean_produto AS produto,
        try_cast(clean_data_venda AS DATE) AS data_venda, units AS quantidade,
        price AS valor_unitario, total AS valor_total, received_at
    FROM classified JOIN counters USING (file_id)
    WHERE motivo IS NULL AND NOT blocked
),
first_candidates AS (
    SELECT * EXCLUDE (received_at) FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY origem, venda_id_origem ORDER BY received_at, file_id, linha_origem
    ) = 1
),
rejects AS (
    SELECT file_id, linha_origem, payload_raw, motivo, detalhe
    FROM classified JOIN counters USING (file_id)
    WHERE motivo IS NOT NULL AND NOT blocked
)
