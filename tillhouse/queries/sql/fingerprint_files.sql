-- with: uploads
SELECT delivery_id, sha256, size_bytes, text IS NOT NULL AS readable FROM uploads
