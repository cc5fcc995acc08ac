SELECT file_id, original_name, COLUMNS('^linhas_.*')::BIGINT
FROM bronze_arquivos
WHERE original_name IN (SELECT string_split(object_key, '/')[-1] FROM load_requests)
