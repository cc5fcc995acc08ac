SELECT file_id, origem, status, received_at,
    CASE
        WHEN file_id IN (SELECT file_id FROM raw_records) THEN 'raw_records'
        WHEN sha256 IN (SELECT sha256(content) FROM landing_objects) THEN 'landing'
        WHEN bronze_uri IS NOT NULL THEN 'archive'
        ELSE 'resend'
    END AS rerun_from
FROM bronze_arquivos
WHERE status IN ('recebido', 'processando', 'falha')
    AND sha256 NOT IN (SELECT sha256 FROM bronze_arquivos WHERE status = 'concluido')
