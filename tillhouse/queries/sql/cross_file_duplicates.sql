-- with: backlog, cleaning, rules, files
WITH winners AS (
    SELECT * EXCLUDE (venda_sk, ingested_at), true AS winner_stored
    FROM silver_vendas
    QUALIFY row_number() OVER (PARTITION BY origem, venda_id_origem ORDER BY ingested_at, venda_sk) = 1
    UNION ALL BY NAME
    SELECT *, false AS winner_stored
    FROM first_candidates ANTI JOIN silver_vendas USING (origem, venda_id_origem)
)
SELECT c.file_id, c.linha_origem, origem, venda_id_origem, c.valor_total,
    w.file_id AS winner_file_id, winner_stored,
    (c.filial, c.produto, c.categoria, c.data_venda, c.quantidade, c.valor_unitario)
        <> (w.filial, w.produto, w.categoria, w.data_venda, w.quantidade, w.valor_unitario)
        AS conflicting
FROM candidates c JOIN winners w USING (origem, venda_id_origem)
WHERE winner_stored OR (c.file_id, c.linha_origem) <> (w.file_id, w.linha_origem)
