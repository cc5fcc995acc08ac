WITH archived AS (
    SELECT sha256, coalesce(sha256(content) = sha256, false) AS sound, octet_length(content) AS size,
        's3://bronze/ingest_date=' || ingest_date || '/origem=' || origem || '/' || sha256 || '__'
            || original_name AS address
    FROM bronze_objects
),
registered AS (
    SELECT sha256, count(*) AS ledger_rows, count(bronze_uri) AS links,
        bool_or(status = 'concluido') AS completed,
        bool_or(EXISTS (FROM archived a WHERE a.sha256 = l.sha256 AND sound AND size <> size_bytes))
            AS wrong_size,
        count(bronze_uri) FILTER (
            NOT EXISTS (FROM archived a WHERE a.sha256 = l.sha256 AND sound AND address = bronze_uri)
        ) AS broken_links
    FROM bronze_arquivos l GROUP BY sha256
)
SELECT sha256, coalesce(ledger_rows, 0) AS ledger_rows, coalesce(copies, 0) AS copies,
    coalesce(sound_copies, 0) AS sound_copies, coalesce(broken_links, 0) AS broken_links,
    CASE
        WHEN c.copies IS NULL AND NOT completed AND links = 0 THEN 'not_archived'
        WHEN c.copies IS NULL THEN 'missing'
        WHEN sound_copies = 0 THEN 'damaged'
        WHEN registered.ledger_rows IS NULL THEN 'unregistered'
        WHEN wrong_size THEN 'wrong_size'
        WHEN sound_copies < copies THEN 'damaged_copy'
        WHEN broken_links > 0 THEN 'wrong_address'
        WHEN links = 0 THEN 'no_address'
        WHEN copies > 1 THEN 'stored_twice'
        ELSE 'ok'
    END AS finding
FROM registered FULL JOIN (
    SELECT sha256, count(*) AS copies, count(*) FILTER (sound) AS sound_copies FROM archived GROUP BY ALL
) c USING (sha256)
