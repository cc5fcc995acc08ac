-- with: stored_rows
SELECT file_id, silver_rows, reject_rows, linhas_validas - silver_rows AS unstored,
    CASE
        WHEN linhas_total IS NULL OR linhas_validas IS NULL OR linhas_rejeitadas IS NULL THEN 'no_counters'
        WHEN linhas_total <> linhas_validas::BIGINT + linhas_rejeitadas THEN 'bad_sum'
        WHEN unstored < 0 THEN 'excess_sales'
        WHEN reject_rows <> linhas_rejeitadas THEN 'reject_mismatch'
        WHEN unstored > 0 THEN 'deduplicated'
        ELSE 'ok'
    END AS finding
FROM stored_rows
WHERE status = 'concluido'
