-- with: uploads
SELECT delivery_id,
    's3://bronze/ingest_date=2025-10-01/origem=' || origem || '/' || sha256 || '__' || original_name
        AS bronze_uri
FROM uploads
