-- with: backlog, cleaning, rules
SELECT origem, clean_venda_id_origem AS venda_id_origem, file_id, linha_origem, received_at,
    count(*) OVER (PARTITION BY origem, clean_venda_id_origem) AS copies
FROM scaled
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY origem, clean_venda_id_origem ORDER BY received_at, file_id, linha_origem
) = 1
