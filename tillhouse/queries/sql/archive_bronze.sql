-- with: uploads
SELECT sha256, origem, original_name, size_bytes,
    's3://bronze/ingest_date=2025-10-01/origem=' || origem || '/' || sha256 || '__' || original_name
        AS bronze_uri
FROM first_uploads
