-- with: product_rejects, cleaning, rules
WITH hindered AS (
    SELECT *,
        CASE
            WHEN origem IS NULL THEN 'no_file'
            WHEN len(cells) <> 7 THEN 'ambiguous'
            WHEN reason IS NOT NULL OR broken_limit IS NOT NULL THEN 'still_invalid'
            WHEN EXISTS (
                SELECT 1 FROM silver_vendas s
                WHERE s.origem = c.origem AND s.venda_id_origem = clean_venda_id_origem
            ) THEN 'already_stored'
        END AS obstacle
    FROM checked c
),
decided AS (
    SELECT *,
        obstacle IS NULL AND row_number() OVER (
            PARTITION BY origem, clean_venda_id_origem, obstacle ORDER BY rejected_at, id
        ) = 1 AS recovered
    FROM hindered
)
SELECT id, coalesce(obstacle, if(recovered, 'recovered', 'repeated')) AS outcome,
    if(recovered, origem, NULL) AS origem,
    if(recovered, clean_venda_id_origem, NULL) AS venda_id_origem,
    if(recovered, total, NULL) AS valor_total
FROM decided
