SELECT file_id, origem, original_name, left(sha256, 12) AS sha256_ini, status,
    COLUMNS('^linhas_.*')::BIGINT, received_at
FROM bronze_arquivos
