-- Each distinct content with its action and, if it is known, its earliest ledger row.
known AS (
    SELECT *, bool_or(status = 'concluido') OVER (PARTITION BY sha256) AS completed
    FROM bronze_arquivos
    QUALIFY row_number() OVER (PARTITION BY sha256 ORDER BY received_at, file_id) = 1
),
planned AS (
    SELECT u.*, k.file_id AS known_file_id,
        CASE WHEN k.file_id IS NULL THEN 'new' WHEN completed THEN 'skip' ELSE 'resume' END AS action,
        coalesce(k.file_id, left(sha256, 32)::UUID::VARCHAR) AS file_id
    FROM first_uploads u LEFT JOIN known k USING (sha256)
)
