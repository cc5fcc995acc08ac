-- with: uploads, registration
SELECT sha256, uploads, action, known_file_id,
    coalesce(k.original_name, p.original_name) AS original_name,
    coalesce(k.origem, p.origem) AS origem,
    coalesce(k.size_bytes, p.size_bytes) AS size_bytes,
    coalesce(k.status, 'processando') AS status
FROM planned p LEFT JOIN known k USING (sha256)
