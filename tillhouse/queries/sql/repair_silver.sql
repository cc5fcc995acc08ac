SELECT venda_sk, coalesce(fault, 'duplicate') AS reason,
    if(fault IS NULL, earliest, NULL) AS kept_venda_sk, valor_total
FROM (
    SELECT *,
        first_value(venda_sk) OVER (
            PARTITION BY origem, venda_id_origem, fault ORDER BY ingested_at, venda_sk
        ) AS earliest
    FROM (
        SELECT *,
            CASE
                WHEN file_id NOT IN (SELECT file_id FROM bronze_arquivos) THEN 'orphan'
                WHEN least(quantidade, valor_unitario, valor_total) <= 0
                    OR valor_total <> quantidade * valor_unitario::DECIMAL(24, 2) THEN 'constraint'
            END AS fault
        FROM silver_vendas
    )
)
WHERE fault IS NOT NULL OR venda_sk <> earliest
