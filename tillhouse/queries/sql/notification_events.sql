-- with: events
SELECT notification_id, record_index, 'vendas.arquivo.recebido' AS event,
    'minio.object.' || bucket_name || '/' || object_key AS resource_id,
    bucket_name, object_key, origem, object_id
FROM events
