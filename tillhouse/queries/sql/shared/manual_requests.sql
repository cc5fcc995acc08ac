-- The manual load requests, each with the origin that governs it.
requests AS (
    SELECT request_id, 0 AS record_index, requested_at, bucket_name, object_key,
        coalesce(
            nullif(origem, ''), string_split(string_split(object_key, '/')[-1], '_')[2], 'DESCONHECIDA'
        ) AS origem
    FROM load_requests
)
