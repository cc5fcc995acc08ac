-- with: stored_rows
SELECT file_id, origem, original_name, silver_rows AS validas, reject_rows AS rejeitadas
FROM stored_rows
