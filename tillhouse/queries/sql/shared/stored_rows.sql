-- The ledger with the number of rows that each file really has.
stored_rows AS (
    SELECT *,
        (SELECT count(*) FROM silver_vendas s WHERE s.file_id = b.file_id) AS silver_rows,
        (SELECT count(*) FROM silver_vendas_rejeitadas r WHERE r.file_id = b.file_id) AS reject_rows
    FROM bronze_arquivos b
)
